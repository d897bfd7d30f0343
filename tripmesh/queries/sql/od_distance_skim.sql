-- uses: trip_rows
SELECT flow, centroidid_o, centroidid_d, count(*) AS trips,
       sum(km) AS total_km, avg(km) AS mean_km, median(km) AS median_km, max(km) AS max_km
FROM trip_rows
GROUP BY ALL
