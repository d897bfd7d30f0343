-- uses: od_matrix_15min, od_table_upsert
WITH recount AS (
    SELECT flow, centroidid_o, centroidid_d, bucket_utc, count(*) AS trips
    FROM od_table_upsert JOIN start_times USING (start_time)
    WHERE centroidid_o IS NOT NULL AND centroidid_d IS NOT NULL
    GROUP BY ALL
)
SELECT flow, centroidid_o, centroidid_d, bucket_utc,
       coalesce(b.trips, 0) AS trips_before, coalesce(a.trips, 0) AS trips_after, trips_after - trips_before AS delta
FROM od_matrix_15min b FULL JOIN recount a USING (flow, centroidid_o, centroidid_d, bucket_utc)
WHERE delta != 0
