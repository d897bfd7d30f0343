-- uses: point_positions
SELECT arrival_no, endpoint, flow, layer,
       CASE WHEN NOT usable THEN 'unusable' ELSE coalesce(max(place), 'outside') END AS reason
FROM leg_ends LEFT JOIN point_positions USING (layer, x, y)
GROUP BY arrival_no, endpoint, flow, layer, usable
HAVING count(*) FILTER (place = 'inside') = 0
