-- uses: arrivals
SELECT flow,
       CASE WHEN late = 0 THEN 'in_order' WHEN late <= 900 THEN 'quarter_hour' WHEN late <= 3600 THEN 'hour'
            WHEN late <= 86400 THEN 'day' ELSE 'longer' END AS band,
       count(*) AS legs, count(*) / sum(count(*)) OVER (PARTITION BY flow) AS share, max(late) AS max_lateness_s
FROM (SELECT flow, date_diff('microsecond', start_utc, latest_utc) / 1e6 AS late FROM arrivals)
GROUP BY flow, band
