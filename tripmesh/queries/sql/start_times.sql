-- Each readable start time with its quarter hour in UTC and in Pacific time.
WITH texts AS (
    SELECT start_time, regexp_extract(trim(start_time, ' '),
        '^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$', 1) AS clock
    FROM (SELECT start_time FROM legs UNION SELECT start_time FROM leg_revisions)
), parsed AS (
    SELECT start_time, try_cast(clock AS TIMESTAMP) AS start_utc
    FROM texts
    WHERE clock[:4] > '0000' AND clock[12:13] < '24'
)
SELECT start_time, start_utc,
       time_bucket(INTERVAL 15 MINUTE, start_utc) AS bucket_utc,
       timezone('America/Los_Angeles', timezone('UTC', bucket_utc)) AS local_time,
       local_time::DATE AS local_date,
       date_diff('minute', bucket_utc, local_time)::INTEGER AS utc_offset_min,
       strftime(local_time, '%Y-%m-%d %H:%M:%S') || printf('%+03d:00', utc_offset_min // 60) AS dt_15
FROM parsed
WHERE start_utc IS NOT NULL
