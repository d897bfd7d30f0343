SELECT leg_id, revision_id, revised_at, withdrawn, flow, start_time,
       if(isnan(COLUMNS('_node_')), NULL, COLUMNS('_node_'))
FROM leg_revisions
QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY revised_at DESC, revision_id DESC) = 1
