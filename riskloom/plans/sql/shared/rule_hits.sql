-- One row per applicant and range or tail rule.
-- uses: percentiles(cells)
SELECT rule_name, feature, y, coalesce(CASE rule_name
    WHEN 'out_of_range' THEN if(feature = 'person_age', x NOT BETWEEN 20 AND 100, x NOT BETWEEN 0 AND 1)
    WHEN 'inconsistent_with_age' THEN person_age BETWEEN 20 AND 100 AND x NOT BETWEEN 0 AND person_age - 14
    WHEN 'not_positive' THEN x <= 0 WHEN 'negative' THEN x < 0 ELSE x > q END, false) AS hit
FROM (
    SELECT rule_name, unnest(features) AS feature FROM (VALUES
        ('out_of_range', ['person_age', 'credit_utilization_ratio']),
        ('inconsistent_with_age', ['person_emp_length']),
        ('not_positive', ['person_income', 'loan_amnt', 'loan_int_rate']),
        ('negative', ['loan_percent_income', 'loan_to_income_ratio', 'debt_to_income_ratio',
            'credit_utilization_ratio']),
        ('above_p99', ['person_income', 'loan_amnt'])) AS rules(rule_name, features)
)
JOIN cells USING (feature) JOIN history USING (row_id) JOIN percentiles_cells USING (feature)
WHERE pct = 99
