-- uses: cells
SELECT column_name, count(*) - count(label) AS missing_count, missing_count / count(*) AS missing_rate,
    CASE column_name WHEN 'person_emp_length' THEN 0.0275 WHEN 'loan_int_rate' THEN 0.0956 END AS expected_rate,
    count(*) AS all_rows
FROM cells GROUP BY column_name
