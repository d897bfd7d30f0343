-- uses: archived_od_rows, read_od_matrix, reconcile_od_tables, reconcile_od_matrices
WITH files AS (
    SELECT run_id, side, regexp_split_to_array(csv_text, '\r?\n') AS lines,
           coalesce(regexp_full_match(lines[2], 'dt_15,(,\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d)+'), false) AS readable,
           len(list_filter(lines[4:], lambda line: line != '')) AS body_lines
    FROM matrix_archive
), matrices AS (
    SELECT run_id, side, count(DISTINCT (centroidid_o, centroidid_d)) AS n_rows,
           count(DISTINCT bucket_utc) AS n_columns, count(DISTINCT line_no) AS read_lines
    FROM read_od_matrix
    GROUP BY ALL
), sides AS (
    SELECT 'od_table' AS artifact, run_id, side, true AS readable, count(*) AS n_rows, 9 AS n_columns,
           count(*) FILTER (NOT sound) AS rejected
    FROM archived_od_rows
    GROUP BY run_id, side
    UNION ALL
    SELECT 'od_matrix', run_id, side, readable, n_rows, n_columns, if(readable, body_lines - coalesce(read_lines, 0), 0)
    FROM files LEFT JOIN matrices USING (run_id, side)
), differing AS (
    SELECT 'od_table' AS artifact, run_id, count(*) AS n FROM reconcile_od_tables GROUP BY run_id
    UNION ALL
    SELECT 'od_matrix', run_id, count(*) FROM reconcile_od_matrices GROUP BY run_id
)
SELECT artifact, run_id,
       coalesce(max(n_rows) FILTER (side = 'expected'), 0) AS expected_rows,
       coalesce(max(n_rows) FILTER (side = 'actual'), 0) AS actual_rows,
       coalesce(max(n_columns) FILTER (side = 'expected'), 0) AS expected_columns,
       coalesce(max(n_columns) FILTER (side = 'actual'), 0) AS actual_columns,
       coalesce(max(n), 0) AS differences,
       sum(rejected)::BIGINT AS rejected,
       CASE WHEN count(*) < 2 THEN 'missing_side'
            WHEN NOT bool_and(readable) THEN 'unreadable_file'
            WHEN sum(rejected) > 0 THEN 'rejected_rows'
            WHEN differences > 0 THEN 'different'
            ELSE 'equal' END AS reason,
       reason = 'equal' AS passed
FROM sides LEFT JOIN differing USING (artifact, run_id)
GROUP BY artifact, run_id
