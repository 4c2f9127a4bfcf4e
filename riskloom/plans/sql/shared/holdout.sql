-- uses: valid
SELECT * FROM valid WHERE applied_on >= DATE '2024-10-01'
