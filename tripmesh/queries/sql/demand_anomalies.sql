-- uses: trip_rows
WITH counts AS (
    SELECT centroidid_o AS centroidid, local_date, hour(local_time) AS local_hour, count(*) AS n
    FROM trip_rows
    WHERE flow != 'ext_int'
    GROUP BY ALL
), grid AS (
    FROM (SELECT DISTINCT centroidid FROM counts), (SELECT DISTINCT local_date FROM counts), range(24) hours(local_hour)
), filled AS (
    SELECT centroidid, local_date, local_hour, isodow(local_date) >= 6 AS weekend, coalesce(n, 0) AS trips
    FROM grid LEFT JOIN counts USING (centroidid, local_date, local_hour)
), compared AS (
    SELECT centroidid, a.local_date, local_hour::INTEGER AS local_hour, a.trips, avg(b.trips) AS expected_trips
    FROM filled a JOIN filled b USING (centroidid, local_hour, weekend)
    WHERE a.local_date != b.local_date
    GROUP BY ALL
)
SELECT *, (trips - expected_trips) / sqrt(expected_trips + 1) AS score FROM compared WHERE abs(score) >= 3
