-- uses: trip_rows
WITH counts AS (
    SELECT centroidid_o AS centroidid, local_date, bucket_utc, count(*) AS n
    FROM trip_rows
    WHERE flow != 'ext_int'
    GROUP BY ALL
), whole_days AS (
    SELECT centroidid, local_date, sum(n)::BIGINT AS day_trips,
           unnest(range(timezone('UTC', timezone('America/Los_Angeles', local_date::TIMESTAMP)),
                        timezone('UTC', timezone('America/Los_Angeles', (local_date + 1)::TIMESTAMP)),
                        INTERVAL 15 MINUTE)) AS bucket_utc
    FROM counts
    GROUP BY centroidid, local_date
), hours AS (
    SELECT centroidid, local_date, day_trips, bucket_utc AS peak_start_utc, (sum(n) OVER ahead)::BIGINT AS peak_trips,
           sum(n) OVER ahead / (4 * max(n) OVER ahead) AS peak_hour_factor
    FROM whole_days LEFT JOIN counts USING (centroidid, local_date, bucket_utc)
    WINDOW ahead AS (PARTITION BY centroidid, local_date ORDER BY bucket_utc ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER ahead = 4
)
SELECT * FROM hours
QUALIFY row_number() OVER (PARTITION BY centroidid, local_date ORDER BY peak_trips DESC NULLS LAST, peak_start_utc) = 1
