-- uses: drift(portfolios)
SELECT batch AS portfolio_id, feature, drift_rank, psi, status, missing_rate_delta
FROM drift_portfolios WHERE is_input AND drift_rank <= 10
