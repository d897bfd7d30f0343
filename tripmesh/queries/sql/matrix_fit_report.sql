-- uses: paired_cells
WITH filled AS (
    SELECT *, coalesce(expected_trips, 0) AS e, coalesce(actual_trips, 0) AS a,
           if(a + e > 0, sqrt(2 * (a - e) ** 2 / (a + e)), 0) AS geh
    FROM paired_cells
)
SELECT run_id, count(*) AS cells, sum(e)::BIGINT AS expected_trips, sum(a)::BIGINT AS actual_trips,
       count(*) FILTER (e != a) AS differing_cells, sqrt(avg((a - e) ** 2)) AS rmse,
       max(geh) AS max_geh, count(*) FILTER (geh >= 5) AS poor_cells
FROM filled
GROUP BY run_id
HAVING count(filled.expected_trips) > 0 AND count(filled.actual_trips) > 0
