-- uses: cells
SELECT a.feature, b.feature AS segment_column, coalesce(b.label, '<Missing>') AS segment, count(*) AS row_count,
    count(*) - count(a.x) AS missing_count, missing_count / row_count AS missing_rate, median(a.x) AS observed_median
FROM (FROM cells WHERE feature IN ('person_emp_length', 'loan_int_rate')) a JOIN cells b USING (row_id)
WHERE b.feature IN ('loan_intent', if(a.feature = 'loan_int_rate', 'loan_grade', 'person_home_ownership'))
GROUP BY 1, 2, 3
