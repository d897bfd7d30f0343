-- uses: trip_rows
WITH ends AS (
    SELECT bucket_utc, local_date,
           unnest([layer_o, layer_d]) AS layer, unnest([centroidid_o, centroidid_d]) AS centroidid,
           unnest([true, false]) AS produced, layer_o = layer_d AND centroidid_o = centroidid_d AS stays
    FROM trip_rows
), counts AS (
    SELECT layer, centroidid, bucket_utc, local_date, count(*) FILTER (produced) AS productions,
           count(*) FILTER (NOT produced) AS attractions, count(*) FILTER (produced AND stays) AS intrazonal
    FROM ends
    GROUP BY ALL
)
SELECT *, (sum(attractions - productions)
           OVER (PARTITION BY layer, centroidid, local_date ORDER BY bucket_utc))::BIGINT AS net_so_far
FROM counts
