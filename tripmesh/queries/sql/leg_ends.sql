-- Two rows per leg, each with the layer that the end is matched to.
-- uses: clean_legs
SELECT arrival_no, flow, 'start' AS endpoint, layer_o AS layer,
       start_node_lng AS x, start_node_lat AS y, start_usable AS usable
FROM clean_legs
UNION ALL
SELECT arrival_no, flow, 'end', layer_d, end_node_lng, end_node_lat, end_usable FROM clean_legs
