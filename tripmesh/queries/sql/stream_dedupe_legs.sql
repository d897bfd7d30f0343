-- uses: clean_legs
SELECT DISTINCT flow, leg_id, start_time, COLUMNS('_node_') FROM clean_legs WHERE leg_id IS NOT NULL
UNION ALL
SELECT flow, leg_id, start_time, COLUMNS('_node_') FROM clean_legs WHERE leg_id IS NULL
