-- The zone records whose interior holds each distinct leg end.
-- uses: point_positions
SELECT * EXCLUDE (place) FROM point_positions WHERE place = 'inside'
