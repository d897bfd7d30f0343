-- Every unmatched point is measured against every edge of its layer.
-- uses: unmatched_endpoints
WITH lost AS (
    FROM unmatched_endpoints JOIN leg_ends USING (arrival_no, endpoint, flow, layer) WHERE reason != 'unusable'
), distances AS (
    SELECT layer, x, y, centroidid, x2 - x1 AS dx, y2 - y1 AS dy,
           if(dx = 0 AND dy = 0, 0, least(1, greatest(0, ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy)))) AS t,
           sqrt((x1 - x + t * dx) ** 2 + (y1 - y + t * dy) ** 2) AS raw, if(raw < 1e-12, 0, raw) AS apart
    FROM (SELECT DISTINCT layer, x, y FROM lost) JOIN zone_edges USING (layer)
    WHERE centroidid IS NOT NULL AND apart < 0.006
), nearest AS (
    SELECT layer, x, y, min(centroidid) AS centroidid, min(apart) AS distance_deg
    FROM (FROM distances QUALIFY apart <= min(apart) OVER (PARTITION BY layer, x, y) + 1e-12)
    GROUP BY ALL
    HAVING distance_deg <= 0.005
)
SELECT arrival_no, endpoint, centroidid, distance_deg FROM lost LEFT JOIN nearest USING (layer, x, y)
