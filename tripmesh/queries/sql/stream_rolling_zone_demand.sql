-- uses: trip_rows
SELECT centroidid_o AS centroidid, bucket_utc - to_minutes(back) AS period_start_utc,
       count(*) AS trips, count(*) FILTER (flow = 'int_ext') AS leaving_trips
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM trip_rows WHERE flow != 'ext_int')
GROUP BY ALL
