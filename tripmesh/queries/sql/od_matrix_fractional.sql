-- uses: trip_rows
SELECT flow, centroidid_o, centroidid_d, bucket_utc, count(*) AS trips, sum(weight) AS weighted_trips
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY arrival_no) AS weight FROM trip_rows)
GROUP BY ALL
