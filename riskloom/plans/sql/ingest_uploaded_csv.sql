-- uses: uploaded
SELECT * EXCLUDE (is_reported, batch) FROM uploaded
