-- uses: od_rows, start_times
WITH kinds AS (
    SELECT *, CASE WHEN centroidid_o IS NULL OR centroidid_d IS NULL THEN 'unzoned'
                   WHEN bucket_utc IS NULL THEN 'untimed' ELSE 'trip' END AS kind
    FROM od_rows LEFT JOIN start_times USING (start_time)
)
SELECT flow, count(DISTINCT arrival_no) AS legs, count(kind) AS od_rows,
       count(*) FILTER (kind = 'unzoned') AS unzoned_rows,
       count(*) FILTER (kind = 'untimed') AS untimed_rows,
       count(*) FILTER (kind = 'trip') AS trips,
       count(DISTINCT (centroidid_o, centroidid_d)) FILTER (kind = 'trip') AS zone_pairs,
       count(DISTINCT bucket_utc) FILTER (kind = 'trip') AS intervals
FROM (VALUES ('int_int'), ('int_ext'), ('ext_int')) flows(flow) LEFT JOIN kinds USING (flow)
GROUP BY flow
