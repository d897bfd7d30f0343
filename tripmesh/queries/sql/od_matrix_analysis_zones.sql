-- uses: point_matches, start_times
SELECT o.centroidid AS centroidid_o, d.centroidid AS centroidid_d, bucket_utc, dt_15, count(*) AS trips
FROM clean_legs
JOIN start_times USING (start_time)
JOIN point_matches o ON o.layer = 'analysis' AND o.x = start_node_lng AND o.y = start_node_lat
JOIN point_matches d ON d.layer = 'analysis' AND d.x = end_node_lng AND d.y = end_node_lat
WHERE o.centroidid IS NOT NULL AND d.centroidid IS NOT NULL
GROUP BY ALL
