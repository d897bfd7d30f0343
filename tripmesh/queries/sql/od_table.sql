-- uses: od_rows
SELECT flow, objectid, leg_id, start_time, COLUMNS('_node_'), centroidid_o, centroidid_d FROM od_rows
