-- Where each distinct leg end lies relative to each zone record at its height, by ray casting.
-- uses: leg_ends, zone_edges
WITH by_ring AS (
    SELECT x, y, feature_id, layer, centroidid, polygon_no, ring_no,
           bool_or(turn = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_ring,
           count_if((y1 > y) != (y2 > y) AND (turn > 0) = (y2 > y1)) % 2 = 1 AS in_ring
    FROM (
        SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS turn
        FROM (SELECT DISTINCT x, y FROM leg_ends WHERE x IS NOT NULL)
        JOIN zone_edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    )
    GROUP BY ALL
)
SELECT x, y, feature_id, layer, centroidid,
       CASE WHEN bool_or(on_ring) THEN 'on_edge'
            WHEN count_if(in_ring) % 2 = 1 THEN 'inside' ELSE 'in_hole' END AS place
FROM by_ring
WHERE on_ring OR in_ring
GROUP BY ALL
