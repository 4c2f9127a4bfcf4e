-- uses: column_gaps
WITH sides AS (
    SELECT feature, label IS NULL AS is_missing, count(*) AS n, median(person_age) AS median_age,
        median(person_income) AS median_income, median(loan_amnt) AS median_amount,
        avg(y) FILTER (y IN (0, 1)) AS default_rate
    FROM cells JOIN history USING (row_id) GROUP BY 1, 2
), wanted AS (
    SELECT column_name AS feature, all_rows, unnest([true, false]) AS is_missing
    FROM column_gaps JOIN data_columns USING (column_name) WHERE is_feature AND missing_count > 0
)
SELECT feature, is_missing, coalesce(n, 0) AS row_count, row_count / all_rows AS row_share, median_age,
    median_income, median_amount, default_rate,
    max(default_rate) FILTER (is_missing) OVER (PARTITION BY feature)
        - max(default_rate) FILTER (NOT is_missing) OVER (PARTITION BY feature) AS default_rate_delta,
    CASE WHEN abs(default_rate_delta) >= 0.05 THEN 'strong' WHEN abs(default_rate_delta) >= 0.02 THEN 'moderate'
        ELSE 'weak' END AS signal_class
FROM wanted LEFT JOIN sides USING (feature, is_missing)
