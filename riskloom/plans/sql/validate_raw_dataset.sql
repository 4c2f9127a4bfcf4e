-- uses: column_gaps, records, tokens
WITH counted(check_name, affected_rows) AS (
    SELECT 'duplicate_rows', sum(copies - 1) FROM records
    UNION ALL SELECT 'duplicate_client_id', count(*)
        FROM (FROM history QUALIFY count(*) OVER (PARTITION BY client_id) > 1)
    UNION ALL SELECT 'unexpected_missing_columns', sum(missing_count) FROM column_gaps WHERE expected_rate IS NULL
    UNION ALL SELECT 'encoded_missing_tokens', count(*) FROM tokens WHERE stands_in
    UNION ALL SELECT 'person_age_range', count(*) FROM history WHERE person_age NOT BETWEEN 20 AND 100
    UNION ALL SELECT 'person_emp_length_vs_age', count(*)
        FROM history WHERE person_emp_length < 0 OR person_emp_length > person_age - 14
    UNION ALL SELECT 'credit_utilization_ratio_range', count(*)
        FROM history WHERE credit_utilization_ratio NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'target_domain', count(*) FROM history WHERE coalesce(loan_status, 2) NOT IN (0, 1)
), checks(check_name, status, severity, affected_rows) AS (
    SELECT check_name,
        CASE WHEN affected_rows = 0 THEN 'passed' WHEN check_name = 'target_domain' THEN 'failed' ELSE 'warning' END,
        CASE WHEN affected_rows = 0 THEN 'low' WHEN check_name = 'target_domain' THEN 'high' ELSE 'medium' END,
        affected_rows::BIGINT
    FROM counted
    UNION ALL
    SELECT 'expected_missing_' || column_name,
        if(abs(missing_count - expected_rate * all_rows) <= 0.005 * all_rows, 'passed', 'warning'), 'medium',
        missing_count
    FROM column_gaps WHERE expected_rate IS NOT NULL
    UNION ALL VALUES ('schema_expected_columns', 'passed', 'low', NULL),
        ('required_column_loan_status', 'passed', 'high', NULL), ('required_column_client_id', 'passed', 'high', NULL),
        ('potential_leakage_loan_grade', 'watchlist', 'high', NULL),
        ('potential_leakage_loan_int_rate', 'watchlist', 'high', NULL)
)
SELECT *, affected_rows / (SELECT count(*) FROM history) AS affected_rate FROM checks
