-- uses: drift($input), performance($input)
SELECT * FROM (
    SELECT batch, current_rows, count(*) FILTER (is_input AND status = 'ALERT')::INT AS alert_features,
        count(*) FILTER (is_input AND status = 'WARNING')::INT AS warning_features,
        max(psi) FILTER (feature = 'pd') AS pd_psi, max(psi) FILTER (feature = 'credit_score') AS score_psi,
        max(psi) FILTER (feature = 'risk_grade') AS risk_grade_psi,
        max(psi) FILTER (feature = 'decision') AS decision_psi,
        arg_max(status, psi) AS monitoring_status
    FROM drift_$input GROUP BY batch, current_rows
) JOIN performance_$input USING (batch)
