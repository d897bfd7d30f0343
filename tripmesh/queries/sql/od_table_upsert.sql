-- The current legs zoned from scratch, by ray casting.
-- uses: merge_leg_revisions, zone_edges
WITH current_legs AS (SELECT * FROM merge_leg_revisions WHERE NOT withdrawn AND flow IS NOT NULL),
points AS (
    SELECT start_node_lng AS x, start_node_lat AS y FROM current_legs
    UNION SELECT end_node_lng, end_node_lat FROM current_legs
), matches AS (
    SELECT x, y, feature_id, layer, centroidid
    FROM (
        SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS turn
        FROM points JOIN zone_edges ON layer != 'analysis' AND y BETWEEN least(y1, y2) AND greatest(y1, y2)
    )
    GROUP BY ALL
    HAVING NOT bool_or(turn = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
       AND count_if((y1 > y) != (y2 > y) AND (turn > 0) = (y2 > y1)) % 2 = 1
)
SELECT arrival_no, revision_id, flow, leg_id, start_time, o.centroidid AS centroidid_o, d.centroidid AS centroidid_d
FROM current_legs
LEFT JOIN matches o
    ON o.layer = if(flow = 'ext_int', 'external', 'internal') AND o.x = start_node_lng AND o.y = start_node_lat
LEFT JOIN matches d
    ON d.layer = if(flow = 'int_ext', 'external', 'internal') AND d.x = end_node_lng AND d.y = end_node_lat
