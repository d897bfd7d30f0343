-- uses: start_times
SELECT arrival_no, start_utc, bucket_utc, dt_15, utc_offset_min FROM legs LEFT JOIN start_times USING (start_time)
