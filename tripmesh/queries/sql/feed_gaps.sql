-- uses: start_times
WITH observed AS (SELECT flow, bucket_utc, count(*) AS n FROM legs JOIN start_times USING (start_time) GROUP BY ALL)
SELECT a.flow, a.bucket_utc + INTERVAL 15 MINUTE AS gap_start_utc, b.bucket_utc AS gap_end_utc,
       date_diff('minute', gap_start_utc, gap_end_utc) // 15 AS missing_intervals, a.n AS legs_before, b.n AS legs_after
FROM observed a ASOF JOIN observed b ON a.flow = b.flow AND a.bucket_utc < b.bucket_utc
WHERE missing_intervals >= 4
