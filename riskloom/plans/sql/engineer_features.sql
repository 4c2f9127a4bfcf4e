-- uses: engineered(applicants)
SELECT original.row_id, * EXCLUDE (original) FROM engineered_applicants
