-- uses: od_matrix_15min
WITH intervals AS (SELECT DISTINCT flow, bucket_utc, dt_15 FROM od_matrix_15min),
pairs AS (SELECT DISTINCT flow, centroidid_o, centroidid_d FROM od_matrix_15min)
SELECT flow, unnest([1, 2, 3])::BIGINT AS line_no,
       unnest([',' || repeat(',count', count(*)),
               'dt_15,,' || string_agg(dt_15, ',' ORDER BY bucket_utc),
               'CentroidID_O,CentroidID_D' || repeat(',', count(*))]) AS line_text
FROM intervals
GROUP BY flow
UNION ALL
SELECT flow, 3 + row_number() OVER (PARTITION BY flow ORDER BY centroidid_o, centroidid_d),
       concat_ws(',', centroidid_o, centroidid_d, string_agg(coalesce(trips, 0), ',' ORDER BY bucket_utc))
FROM pairs JOIN intervals USING (flow) LEFT JOIN od_matrix_15min USING (flow, centroidid_o, centroidid_d, bucket_utc)
GROUP BY flow, centroidid_o, centroidid_d
