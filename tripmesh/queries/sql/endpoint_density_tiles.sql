-- uses: leg_ends
SELECT zoom, floor(x * 2 ** zoom)::BIGINT AS tile_x, floor(y * 2 ** zoom)::BIGINT AS tile_y,
       count(*) FILTER (endpoint = 'start') AS starts, count(*) FILTER (endpoint = 'end') AS ends
FROM (SELECT *, unnest([4, 7, 10]) AS zoom FROM leg_ends WHERE usable)
GROUP BY ALL
