-- uses: trip_rows
WITH slotted AS (
    SELECT *, if(isodow(local_date) >= 6, 'weekend', 'weekday') AS day_type,
           (hour(local_time) * 4 + minute(local_time) // 15)::INTEGER AS slot
    FROM trip_rows
)
SELECT flow, centroidid_o, centroidid_d, day_type, slot, count(*) AS trips, n_days, count(*) / n_days AS mean_trips
FROM slotted JOIN (SELECT day_type, count(DISTINCT local_date) AS n_days FROM slotted GROUP BY ALL) USING (day_type)
GROUP BY flow, centroidid_o, centroidid_d, day_type, slot, n_days
