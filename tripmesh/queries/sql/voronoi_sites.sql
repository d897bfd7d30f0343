-- uses: leg_ends
SELECT min(arrival_no) AS site_id, x, y, count(*) AS legs
FROM leg_ends
WHERE flow = 'int_int' AND endpoint = 'start' AND usable
GROUP BY x, y
