-- uses: history
SELECT * EXCLUDE (row_id), count(*) AS copies, min(row_id) AS first_row_id FROM history GROUP BY ALL
