-- Every end point is measured against every site.
-- uses: voronoi_sites, start_times
WITH counted AS (
    FROM clean_legs JOIN start_times USING (start_time) WHERE flow = 'int_int' AND start_usable AND end_usable
), distances AS NOT MATERIALIZED (
    SELECT end_node_lng, end_node_lat, site_id,
           sqrt((x - end_node_lng) * (x - end_node_lng) + (y - end_node_lat) * (y - end_node_lat)) AS apart
    FROM (SELECT DISTINCT end_node_lng, end_node_lat FROM counted), voronoi_sites
), nearest AS (
    SELECT end_node_lng, end_node_lat, min(site_id) AS site_d
    FROM distances
    JOIN (SELECT end_node_lng, end_node_lat, min(apart) AS closest FROM distances GROUP BY ALL)
        USING (end_node_lng, end_node_lat)
    WHERE apart <= closest + 1e-12
    GROUP BY ALL
)
SELECT site_id AS site_o, site_d, bucket_utc, count(*) AS trips
FROM counted
JOIN nearest USING (end_node_lng, end_node_lat)
JOIN voronoi_sites ON x = start_node_lng AND y = start_node_lat
GROUP BY ALL
