-- One row per leg, origin match and destination match.
-- uses: clean_legs, point_matches
SELECT l.*, o.centroidid AS centroidid_o, d.centroidid AS centroidid_d
FROM clean_legs l
LEFT JOIN point_matches o ON o.layer = layer_o AND o.x = start_node_lng AND o.y = start_node_lat
LEFT JOIN point_matches d ON d.layer = layer_d AND d.x = end_node_lng AND d.y = end_node_lat
