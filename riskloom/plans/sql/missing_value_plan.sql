-- uses: column_gaps
SELECT column_name, missing_count, missing_rate,
    row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS missing_rank,
    missing_rate - expected_rate AS delta_vs_plan,
    CASE WHEN abs(missing_count - expected_rate * all_rows) <= 0.002 * all_rows THEN 'match_plan'
        WHEN expected_rate IS NOT NULL THEN 'review_delta' END AS plan_status,
    CASE WHEN missing_count > 0 AND (is_primary OR is_leakage)
        THEN if(is_text, 'explicit_missing_category', 'median') END AS treatment,
    treatment IS NOT NULL AND (missing_rate >= 0.01 OR expected_rate IS NOT NULL) AS add_indicator
FROM column_gaps JOIN data_columns USING (column_name)
