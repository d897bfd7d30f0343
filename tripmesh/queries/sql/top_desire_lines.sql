-- uses: trip_rows, zone_geometry_summary
WITH pairs AS (
    SELECT flow, layer_o, layer_d, centroidid_o, centroidid_d, count(*) AS trips
    FROM trip_rows
    WHERE flow != 'int_int' OR centroidid_o != centroidid_d
    GROUP BY ALL
)
SELECT flow,
       (row_number() OVER (PARTITION BY flow ORDER BY trips DESC, centroidid_o, centroidid_d))::INTEGER AS pair_rank,
       centroidid_o, centroidid_d, trips, trips / sum(trips) OVER (PARTITION BY flow) AS share,
       o.centroid_x AS x_o, o.centroid_y AS y_o, d.centroid_x AS x_d, d.centroid_y AS y_d
FROM pairs
JOIN zone_geometry_summary o ON o.layer = layer_o AND o.centroidid = centroidid_o
JOIN zone_geometry_summary d ON d.layer = layer_d AND d.centroidid = centroidid_d
QUALIFY pair_rank <= 20
