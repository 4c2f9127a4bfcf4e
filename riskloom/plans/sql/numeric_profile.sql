-- uses: numeric_summary
SELECT * FROM numeric_summary
