-- uses: trip_rows, arrivals
SELECT flow, centroidid_o, bucket_utc,
       count(*) FILTER (latest_utc < bucket_utc + INTERVAL 75 MINUTE) AS trips,
       count(*) FILTER (latest_utc >= bucket_utc + INTERVAL 75 MINUTE) AS late_trips
FROM trip_rows JOIN arrivals USING (arrival_no, flow)
GROUP BY ALL
