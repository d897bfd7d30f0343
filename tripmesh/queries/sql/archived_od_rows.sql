-- Archived OD rows with numeric zone ids, and whether both ids were sound.
SELECT run_id, side, objectid, leg_id, start_time, if(isnan(COLUMNS('_node_')), NULL, COLUMNS('_node_')),
       o AS centroidid_o, d AS centroidid_d,
       (o IS NOT NULL OR coalesce(trim(centroidid_o, ' '), '') = '')
       AND (d IS NOT NULL OR coalesce(trim(centroidid_d, ' '), '') = '') AS sound
FROM (
    SELECT *, try_cast(regexp_extract(centroidid_o, '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT) AS o,
              try_cast(regexp_extract(centroidid_d, '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT) AS d
    FROM od_archive
)
