-- uses: column_gaps, records
SELECT count(*) AS row_count, 29 AS column_count,
    count(*) - (SELECT count(*) FROM records) AS duplicate_rows,
    count(*) - count(DISTINCT coalesce(client_id, '')) AS duplicate_ids,
    (SELECT count(*)::INT FROM column_gaps WHERE missing_count > 0) AS columns_with_missing,
    (SELECT sum(missing_count)::BIGINT FROM column_gaps) AS missing_cells,
    count(*) - count(loan_status) AS target_missing, list_sort(list_distinct(list(loan_status))) AS target_values,
    count(*) FILTER (loan_status = 1) AS defaults, count(*) FILTER (loan_status = 0) AS non_defaults,
    defaults / nullif(defaults + non_defaults, 0) AS default_rate,
    greatest(defaults, non_defaults) / nullif(least(defaults, non_defaults), 0) AS imbalance_ratio,
    CASE WHEN default_rate BETWEEN 0.25 AND 0.75 THEN 'not severely imbalanced'
        WHEN default_rate BETWEEN 0.1 AND 0.9 THEN 'moderately imbalanced'
        WHEN default_rate >= 0 THEN 'strongly imbalanced' END AS imbalance_class
FROM history
