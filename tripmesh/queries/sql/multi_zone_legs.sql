-- uses: clean_legs, point_matches
WITH found AS (
    SELECT layer, x, y, count(*) AS n, array_to_string(list_sort(list_distinct(list(centroidid))), ',') AS ids
    FROM point_matches
    GROUP BY ALL
)
SELECT flow, objectid, leg_id, coalesce(o.n, 0) AS origin_matches, coalesce(d.n, 0) AS destination_matches,
       coalesce(o.ids, '') AS origin_ids, coalesce(d.ids, '') AS destination_ids,
       coalesce(o.n, 1) * coalesce(d.n, 1) AS od_rows
FROM clean_legs
LEFT JOIN found o ON o.layer = layer_o AND o.x = start_node_lng AND o.y = start_node_lat
LEFT JOIN found d ON d.layer = layer_d AND d.x = end_node_lng AND d.y = end_node_lat
WHERE o.n > 1 OR d.n > 1
