-- uses: drift(portfolios)
SELECT batch AS portfolio_id, feature,
    if(is_input, 'FEATURE', upper(replace(feature, 'credit_', ''))) || '_DRIFT' AS alert_type, status AS severity, psi
FROM drift_portfolios WHERE psi >= 0.1
