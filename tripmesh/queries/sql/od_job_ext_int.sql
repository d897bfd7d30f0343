-- uses: od_matrix_15min
SELECT * EXCLUDE (flow) FROM od_matrix_15min WHERE flow = 'ext_int'
