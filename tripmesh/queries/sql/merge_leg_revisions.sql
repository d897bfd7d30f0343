-- uses: clean_legs, stream_latest_revisions
SELECT arrival_no, coalesce(r.flow, l.flow) AS flow, leg_id, coalesce(r.start_time, l.start_time) AS start_time,
       coalesce(r.start_node_lat, l.start_node_lat) AS start_node_lat,
       coalesce(r.start_node_lng, l.start_node_lng) AS start_node_lng,
       coalesce(r.end_node_lat, l.end_node_lat) AS end_node_lat,
       coalesce(r.end_node_lng, l.end_node_lng) AS end_node_lng,
       revision_id, coalesce(withdrawn, false) AS withdrawn
FROM clean_legs l FULL JOIN stream_latest_revisions r USING (leg_id)
