-- uses: od_matrix_15min
WITH heights AS (
    SELECT flow, count(DISTINCT (centroidid_o, centroidid_d)) AS zone_pairs FROM od_matrix_15min GROUP BY flow
)
SELECT flow, row_number() OVER (PARTITION BY flow ORDER BY bucket_utc) AS column_no, dt_15, zone_pairs,
       zone_pairs - count(*) AS zero_cells, sum(cell.trips)::BIGINT AS trips, max(cell.trips) AS max_trips,
       first(centroidid_o ORDER BY cell.trips DESC, centroidid_o, centroidid_d) AS top_centroidid_o,
       first(centroidid_d ORDER BY cell.trips DESC, centroidid_o, centroidid_d) AS top_centroidid_d
FROM od_matrix_15min cell JOIN heights USING (flow)
GROUP BY flow, bucket_utc, dt_15, zone_pairs
