-- The OD rows with both zone ids and a readable start time.
-- uses: od_rows, start_times
SELECT * FROM od_rows JOIN start_times USING (start_time) WHERE centroidid_o IS NOT NULL AND centroidid_d IS NOT NULL
