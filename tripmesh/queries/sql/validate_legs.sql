-- uses: clean_legs, start_times
WITH flags AS (
    SELECT flow, [
        leg_id IS NULL,
        leg_id IS NOT NULL AND row_number() OVER (PARTITION BY flow, leg_id ORDER BY arrival_no) > 1,
        coalesce(trim(start_time, ' '), '') = '',
        trim(start_time, ' ') != '' AND start_utc IS NULL,
        start_node_lat IS NULL OR start_node_lng IS NULL OR end_node_lat IS NULL OR end_node_lng IS NULL,
        greatest(abs(start_node_lat), abs(end_node_lat)) > 90 OR greatest(abs(start_node_lng), abs(end_node_lng)) > 180,
        start_node_lat = 0 AND start_node_lng = 0 OR end_node_lat = 0 AND end_node_lng = 0
    ] AS broken
    FROM clean_legs LEFT JOIN start_times USING (start_time)
), rules AS (
    SELECT flow, unnest(broken || [list_bool_or(broken)]) AS broken,
           unnest(['missing_id', 'repeated_id', 'missing_time', 'unreadable_time',
                   'missing_coordinate', 'out_of_range', 'zero_point', 'any']) AS rule
    FROM flags
)
SELECT flow, rule, count(*) AS legs, count(*) FILTER (broken) AS failed FROM rules GROUP BY ALL
