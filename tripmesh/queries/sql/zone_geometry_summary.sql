-- Areas and moments by trapezoids, measured from each ring's south-west corner.
-- uses: zone_edges
WITH shifted AS (
    SELECT *, min(x1) OVER ring AS x0, min(y1) OVER ring AS y0
    FROM zone_edges
    WHERE centroidid IS NOT NULL
    WINDOW ring AS (PARTITION BY feature_id, polygon_no, ring_no)
), rings AS (
    SELECT layer, centroidid, feature_id, polygon_no, ring_no, x0, y0, max(x1) AS max_x, max(y1) AS max_y,
           sum((y2 - y1) * ((x1 - x0) + (x2 - x0)) / 2) AS signed,
           sum((y2 - y1) * ((x1 - x0) ** 2 + (x1 - x0) * (x2 - x0) + (x2 - x0) ** 2) / 6) AS moment_x,
           sum((x1 - x2) * ((y1 - y0) ** 2 + (y1 - y0) * (y2 - y0) + (y2 - y0) ** 2) / 6) AS moment_y,
           sum(sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)) AS outline
    FROM shifted
    GROUP BY ALL
)
SELECT layer, centroidid, count(DISTINCT feature_id) AS n_records,
       count(*) FILTER (ring_no = 1) AS n_polygons, count(*) FILTER (ring_no > 1) AS n_holes,
       sum(weight) AS area, sum(outline) AS perimeter,
       sum(weight * (x0 + moment_x / signed)) / area AS centroid_x,
       sum(weight * (y0 + moment_y / signed)) / area AS centroid_y,
       min(x0) AS min_x, min(y0) AS min_y, max(max_x) AS max_x, max(max_y) AS max_y
FROM (SELECT *, if(ring_no = 1, 1, -1) * abs(signed) AS weight FROM rings)
GROUP BY layer, centroidid
