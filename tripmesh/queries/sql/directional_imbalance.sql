-- uses: trip_rows
WITH sided AS (
    SELECT if(flow = 'int_int', 'internal', 'cordon') AS kind,
           CASE flow WHEN 'int_int' THEN list_sort([centroidid_o, centroidid_d])
                     WHEN 'int_ext' THEN [centroidid_o, centroidid_d] ELSE [centroidid_d, centroidid_o] END AS pair,
           if(hour(local_time) < 12, 'am', 'pm') AS half_day, layer_o = 'internal' AND centroidid_o = pair[1] AS from_a
    FROM trip_rows
    WHERE flow != 'int_int' OR centroidid_o != centroidid_d
)
SELECT kind, pair[1] AS zone_a, pair[2] AS zone_b, half_day, count(*) FILTER (from_a) AS trips_ab,
       count(*) FILTER (NOT from_a) AS trips_ba, avg(if(from_a, 1, -1)) AS imbalance
FROM sided
GROUP BY ALL
