-- uses: verdicts(portfolios)
SELECT batch AS portfolio_id, (SELECT count(*) FROM loan_applicants) AS reference_rows, current_rows, alert_features,
    warning_features, pd_psi, score_psi, risk_grade_psi, decision_psi, monitoring_status, performance_status
FROM verdicts_portfolios
