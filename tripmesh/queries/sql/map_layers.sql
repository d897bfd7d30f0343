-- uses: leg_ends
SELECT layer, feature_id, if(layer = 'internal', 1, 2) AS draw_order, if(layer = 'internal', 'black', 'green') AS color,
       NULL::VARCHAR AS flow, centroidid, count(*) AS n_points,
       min(p.x) AS min_x, min(p.y) AS min_y, max(p.x) AS max_x, max(p.y) AS max_y
FROM (SELECT layer, feature_id, centroidid, unnest(flatten(flatten(geometry))) AS p FROM zones)
WHERE layer != 'analysis'
GROUP BY layer, feature_id, centroidid
UNION ALL
SELECT endpoint, arrival_no, if(endpoint = 'start', 3, 4), if(endpoint = 'start', 'red', 'blue'),
       flow, NULL, 1, x, y, x, y
FROM leg_ends
WHERE x IS NOT NULL AND y IS NOT NULL
