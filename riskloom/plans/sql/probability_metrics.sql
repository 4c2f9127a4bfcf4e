-- uses: metrics(valid)
SELECT counts.*, roc_auc, pr_auc, ks, gini, brier, confusion.* EXCLUDE (grp)
FROM (
    SELECT model_key, count(*) FILTER (pd BETWEEN 0 AND 1 AND loan_status IN (0, 1)) AS valid_rows,
        count(*) - count(*) FILTER (pd BETWEEN 0 AND 1) AS invalid_pd_rows,
        count(*) - count(*) FILTER (loan_status IN (0, 1)) AS invalid_label_rows
    FROM backtest_scores GROUP BY model_key
) counts
LEFT JOIN metrics_valid ON grp = model_key
LEFT JOIN (
    SELECT grp, count(*) FILTER (pd >= 0.5 AND y = 1) AS true_positives,
        count(*) FILTER (pd >= 0.5 AND y = 0) AS false_positives,
        count(*) FILTER (pd < 0.5 AND y = 1) AS false_negatives,
        count(*) FILTER (pd < 0.5 AND y = 0) AS true_negatives,
        coalesce(avg(y) FILTER (pd >= 0.5), 0) AS precision_at_0_5,
        coalesce(avg((pd >= 0.5)::INT) FILTER (y = 1), 0) AS recall_at_0_5
    FROM valid GROUP BY grp
) confusion USING (grp)
