-- Each point ends up at the first depth at which its cell is not overloaded.
-- uses: leg_ends
WITH points AS (SELECT x, y, count(*) AS n, sum(count(*)) OVER () AS total FROM leg_ends WHERE usable GROUP BY x, y),
placed AS (
    SELECT *, floor(x * 2 ** depth)::BIGINT AS cell_x, floor(y * 2 ** depth)::BIGINT AS cell_y
    FROM (SELECT *, unnest(range(15))::INTEGER AS depth FROM points)
), loaded AS (
    SELECT *, (sum(n) OVER (PARTITION BY depth, cell_x, cell_y))::BIGINT AS points FROM placed
)
SELECT DISTINCT depth, cell_x, cell_y, points, points * 500 > total AS overloaded
FROM loaded
WHERE depth = 14 OR NOT overloaded
QUALIFY depth = min(depth) OVER (PARTITION BY x, y)
