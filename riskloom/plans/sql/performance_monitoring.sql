-- uses: performance(portfolios)
SELECT batch AS portfolio_id, * EXCLUDE (batch), roc_auc - 0.8969 AS roc_auc_delta, pr_auc - 0.8062 AS pr_auc_delta,
    ks - 0.6427 AS ks_delta, brier - 0.0836 AS brier_delta
FROM performance_portfolios
