-- uses: paired_cells
SELECT run_id, centroidid_o, centroidid_d, bucket_utc,
       CASE WHEN count(actual_trips) OVER pair = 0 THEN 'missing_pair'
            WHEN count(expected_trips) OVER pair = 0 THEN 'extra_pair'
            WHEN actual_trips IS NULL THEN 'missing_interval'
            WHEN expected_trips IS NULL THEN 'extra_interval'
            ELSE 'changed' END AS kind,
       expected_trips, actual_trips
FROM paired_cells
WINDOW pair AS (PARTITION BY run_id, centroidid_o, centroidid_d)
QUALIFY expected_trips IS DISTINCT FROM actual_trips
