-- uses: leg_ends
SELECT count(*) AS n_points, count(DISTINCT (x, y)) AS n_sites, avg(x) AS centre_x, avg(y) AS centre_y,
       2 * (greatest(max(x), max(y)) - least(min(x), min(y))) AS radius,
       min(x) - 0.1 AS min_x, min(y) - 0.1 AS min_y, max(x) + 0.1 AS max_x, max(y) + 0.1 AS max_y
FROM leg_ends
WHERE flow = 'int_int' AND endpoint = 'start' AND usable
