-- uses: column_gaps, records, tokens
WITH per_column(category, subject, affected, level) AS (
    SELECT 'Missing', column_name, missing_count,
        CASE WHEN missing_rate >= 0.1 THEN 'high' WHEN missing_rate >= 0.02 THEN 'medium' ELSE 'low' END
    FROM column_gaps WHERE missing_count > 0
    UNION ALL SELECT 'Invalid', column_name, count(*), 'medium' FROM tokens WHERE stands_in GROUP BY column_name
), findings AS (
    FROM per_column
    UNION ALL SELECT name, '-', 0, 'low'
        FROM unnest(['Missing', 'Invalid']) AS kinds(name) WHERE name NOT IN (SELECT category FROM per_column)
    UNION ALL SELECT 'Duplicate', 'rows', coalesce(sum(copies), 0), 'medium' FROM records WHERE copies > 1
    UNION ALL SELECT 'Duplicate', 'client_id', count(*), 'high'
        FROM (FROM history QUALIFY count(*) OVER (PARTITION BY client_id) > 1)
    UNION ALL SELECT unnest(['Range violation', 'Outlier']), 'person_age', count(*), 'medium'
        FROM history WHERE person_age NOT BETWEEN 20 AND 100
    UNION ALL SELECT unnest(['Range violation', 'Outlier']), 'person_emp_length', count(*), 'medium'
        FROM history WHERE person_age BETWEEN 20 AND 100 AND person_emp_length NOT BETWEEN 0 AND person_age - 14
    UNION ALL SELECT 'Potential leakage', unnest(['loan_grade', 'loan_int_rate']), NULL, 'high'
)
SELECT category, subject, affected::BIGINT AS affected_rows, affected / (SELECT count(*) FROM history) AS affected_rate,
    if(affected = 0, 'low', level) AS severity,
    CASE WHEN affected = 0 THEN 'passed' WHEN affected > 0 THEN 'open' ELSE 'deferred_to_leakage_audit' END AS status
FROM findings
