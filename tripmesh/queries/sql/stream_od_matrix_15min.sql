-- The stream must end up with the matrix of the batch job.
-- uses: od_matrix_15min
SELECT * FROM od_matrix_15min
