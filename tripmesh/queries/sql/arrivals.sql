-- Legs with a readable time, and the latest start among those of their flow that had arrived by then.
-- uses: start_times
SELECT arrival_no, flow, start_utc, max(start_utc) OVER (PARTITION BY flow ORDER BY arrival_no) AS latest_utc
FROM legs JOIN start_times USING (start_time)
