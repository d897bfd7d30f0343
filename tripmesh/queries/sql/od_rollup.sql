-- uses: trip_rows
SELECT grain, if(grain != 'all', flow, NULL) AS flow,
       if(grain IN ('pair', 'origin'), centroidid_o, NULL) AS centroidid_o,
       if(grain IN ('pair', 'destination'), centroidid_d, NULL) AS centroidid_d,
       count(*) AS trips, count(DISTINCT leg_id) AS distinct_legs, count(DISTINCT local_date) AS active_days
FROM (SELECT *, unnest(['pair', 'origin', 'destination', 'flow', 'all']) AS grain FROM trip_rows)
GROUP BY 1, 2, 3, 4
