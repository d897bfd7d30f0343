-- uses: clean_legs
SELECT arrival_no, flow, leg_id, start_time, COLUMNS('_node_'), count(*) OVER leg AS copies,
       count(DISTINCT (flow, start_time, start_node_lat, start_node_lng, end_node_lat, end_node_lng))
           OVER leg AS versions
FROM clean_legs
WINDOW leg AS (PARTITION BY leg_id, if(leg_id IS NULL, arrival_no, 0))
QUALIFY arrival_no = max(arrival_no) OVER leg
