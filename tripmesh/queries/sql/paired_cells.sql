-- Each archived cell's count on both sides, null where a side lacks it.
-- uses: read_od_matrix
SELECT run_id, centroidid_o, centroidid_d, bucket_utc,
       sum(trips) FILTER (side = 'expected')::BIGINT AS expected_trips,
       sum(trips) FILTER (side = 'actual')::BIGINT AS actual_trips
FROM read_od_matrix
GROUP BY ALL
