-- uses: trip_rows
SELECT flow, local_date, count(DISTINCT (centroidid_o, centroidid_d, bucket_utc)) AS cells,
       count(DISTINCT (centroidid_o, centroidid_d)) AS zone_pairs, count(DISTINCT bucket_utc) AS intervals,
       count(*) AS trips, min(bucket_utc) AS first_bucket_utc, max(bucket_utc) AS last_bucket_utc
FROM trip_rows
GROUP BY ALL
