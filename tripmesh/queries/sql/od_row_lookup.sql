-- uses: od_table
SELECT flow, objectid - 1 AS row_label, * EXCLUDE (flow)
FROM od_table
WHERE row_label = 28 OR row_label BETWEEN 56705 AND 56710
