-- uses: clean_legs
SELECT flow, objectid - 1 AS row_label, leg_id, start_time, COLUMNS('_node_'),
       count(*) OVER (PARTITION BY flow) AS n_rows, 6 AS n_columns
FROM clean_legs
QUALIFY objectid <= 5
