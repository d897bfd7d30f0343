-- uses: leg_ends
WITH edges AS (
    SELECT unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q
    FROM (SELECT unnest(flatten(arg_min(geometry, boundary_id))) AS ring FROM boundaries)
), inside AS (
    SELECT x, y
    FROM (
        SELECT *, (q.x - p.x) * (y - p.y) - (q.y - p.y) * (x - p.x) AS turn
        FROM (SELECT DISTINCT x, y FROM leg_ends) JOIN edges ON y BETWEEN least(p.y, q.y) AND greatest(p.y, q.y)
    )
    GROUP BY ALL
    HAVING NOT bool_or(turn = 0 AND x BETWEEN least(p.x, q.x) AND greatest(p.x, q.x))
       AND count_if((p.y > y) != (q.y > y) AND (turn > 0) = (q.y > p.y)) % 2 = 1
), counts AS (
    SELECT flow,
           if(start_usable AND end_usable, if(s.x IS NULL, 'ext_', 'int_') || if(e.x IS NULL, 'ext', 'int'), 'unknown')
               AS derived_flow,
           count(*) AS legs
    FROM clean_legs
    LEFT JOIN inside s ON s.x = start_node_lng AND s.y = start_node_lat
    LEFT JOIN inside e ON e.x = end_node_lng AND e.y = end_node_lat
    GROUP BY ALL
)
SELECT *, legs / sum(legs) OVER (PARTITION BY flow) AS share FROM counts
