-- Every edge of every ring. Ring 1 of a polygon is its shell.
WITH polygons AS (
    SELECT feature_id, layer, centroidid, unnest(geometry) AS rings, generate_subscripts(geometry, 1) AS polygon_no
    FROM zones
), rings AS (
    SELECT * EXCLUDE (rings), unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM polygons
), edges AS (
    SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q FROM rings
)
SELECT * EXCLUDE (p, q), p.x AS x1, p.y AS y1, q.x AS x2, q.y AS y2 FROM edges
