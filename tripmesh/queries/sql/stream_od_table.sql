-- uses: od_rows
SELECT arrival_no, flow, leg_id, start_time, COLUMNS('_node_'), centroidid_o, centroidid_d FROM od_rows
