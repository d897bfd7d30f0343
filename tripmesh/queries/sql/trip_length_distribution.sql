-- uses: clean_legs
SELECT *, legs / sum(legs) OVER (PARTITION BY flow) AS share,
       sum(legs) OVER (PARTITION BY flow ORDER BY bin_km) / sum(legs) OVER (PARTITION BY flow) AS cumulative_share
FROM (SELECT flow, floor(km)::BIGINT AS bin_km, count(*) AS legs FROM clean_legs WHERE km IS NOT NULL GROUP BY ALL)
