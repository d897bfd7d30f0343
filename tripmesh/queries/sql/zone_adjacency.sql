-- uses: zone_edges
WITH edges AS (
    SELECT DISTINCT feature_id, layer, centroidid, layer = 'analysis' AS sheet,
           least([x1, y1], [x2, y2]) AS p, greatest([x1, y1], [x2, y2]) AS q
    FROM zone_edges
    WHERE p != q
)
SELECT a.feature_id AS feature_a, b.feature_id AS feature_b, a.layer AS layer_a, b.layer AS layer_b,
       a.centroidid AS centroidid_a, b.centroidid AS centroidid_b,
       count(*) AS shared_edges, sum(list_distance(p, q)) AS border_length
FROM edges a JOIN edges b USING (sheet, p, q)
WHERE a.feature_id < b.feature_id
GROUP BY ALL
