-- Legs with their row number, their zone layers, NaN as null, and whether each end is usable.
SELECT *,
       coalesce(abs(start_node_lat) <= 90 AND abs(start_node_lng) <= 180
                AND NOT (start_node_lat = 0 AND start_node_lng = 0), false) AS start_usable,
       coalesce(abs(end_node_lat) <= 90 AND abs(end_node_lng) <= 180
                AND NOT (end_node_lat = 0 AND end_node_lng = 0), false) AS end_usable,
       CASE WHEN start_usable AND end_usable THEN 2 * 6371 * asin(sqrt(least(1,
           sin(radians(end_node_lat - start_node_lat) / 2) ** 2
           + cos(radians(start_node_lat)) * cos(radians(end_node_lat))
             * sin(radians(end_node_lng - start_node_lng) / 2) ** 2))) END AS km
FROM (
    SELECT arrival_no, flow, leg_id, start_time,
           if(isnan(COLUMNS('_node_')), NULL, COLUMNS('_node_')),
           row_number() OVER (PARTITION BY flow ORDER BY arrival_no) AS objectid,
           if(flow = 'ext_int', 'external', 'internal') AS layer_o,
           if(flow = 'int_ext', 'external', 'internal') AS layer_d
    FROM legs
)
