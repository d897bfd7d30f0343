-- uses: archived_od_rows
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, side, objectid ORDER BY
        centroidid_o NULLS FIRST, centroidid_d NULLS FIRST, leg_id NULLS FIRST, start_time NULLS FIRST,
        start_node_lat NULLS FIRST, start_node_lng NULLS FIRST, end_node_lat NULLS FIRST, end_node_lng NULLS FIRST
    ) AS match_no
    FROM archived_od_rows
), compared AS (
    SELECT run_id, objectid, match_no,
           CASE WHEN a.side IS NULL THEN 'missing' WHEN e.side IS NULL THEN 'extra' ELSE 'changed' END AS kind,
           [if(e.leg_id IS DISTINCT FROM a.leg_id, 'leg_id', NULL),
            if(e.start_time IS DISTINCT FROM a.start_time, 'start_time', NULL)]
           || list_transform(
               [('start_node_lat', e.start_node_lat, a.start_node_lat),
                ('start_node_lng', e.start_node_lng, a.start_node_lng),
                ('end_node_lat', e.end_node_lat, a.end_node_lat),
                ('end_node_lng', e.end_node_lng, a.end_node_lng)],
               lambda c: if(c[2] IS NOT DISTINCT FROM c[3] OR abs(c[2] - c[3]) <= 1e-8 + 1e-5 * abs(c[3]), NULL, c[1]))
           || [if(e.centroidid_o IS DISTINCT FROM a.centroidid_o, 'centroidid_o', NULL),
               if(e.centroidid_d IS DISTINCT FROM a.centroidid_d, 'centroidid_d', NULL)] AS names
    FROM (FROM numbered WHERE side = 'expected') e
    FULL JOIN (FROM numbered WHERE side = 'actual') a USING (run_id, objectid, match_no)
)
SELECT run_id, objectid, match_no, kind, if(kind = 'changed', array_to_string(names, ','), NULL) AS changed_columns
FROM compared
WHERE kind != 'changed' OR list_count(names) > 0
