-- uses: trip_rows
SELECT flow, centroidid_o, centroidid_d, bucket_utc, dt_15, count(*) AS trips FROM trip_rows GROUP BY ALL
