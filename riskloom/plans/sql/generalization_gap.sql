-- uses: metrics(development), metrics(holdout)
SELECT *, abs(development_value - holdout_value) AS absolute_gap
FROM (
    SELECT model_key, unnest(['roc_auc', 'pr_auc', 'ks', 'brier']) AS metric,
        unnest([d.roc_auc, d.pr_auc, d.ks, d.brier]) AS development_value,
        unnest([h.roc_auc, h.pr_auc, h.ks, h.brier]) AS holdout_value
    FROM (SELECT DISTINCT model_key FROM backtest_scores)
    LEFT JOIN metrics_development d ON d.grp = model_key LEFT JOIN metrics_holdout h ON h.grp = model_key
)
