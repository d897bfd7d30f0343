-- uses: map_layers
SELECT * FROM map_layers WHERE max_x >= -122 AND min_x <= -121.85 AND max_y >= 37.46 AND min_y <= 37.59
