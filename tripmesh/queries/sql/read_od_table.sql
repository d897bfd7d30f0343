-- uses: archived_od_rows
SELECT * EXCLUDE (sound) FROM archived_od_rows WHERE sound
