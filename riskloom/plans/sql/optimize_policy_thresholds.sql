-- uses: candidates(valid)
SELECT * FROM candidates_valid
