-- uses: compared($input)
SELECT batch, current_rows, feature, feature_type,
    feature NOT IN ('pd', 'credit_score', 'risk_grade', 'decision') AS is_input, sum(psi_term) AS psi,
    CASE WHEN psi >= 0.25 THEN 'ALERT' WHEN psi >= 0.1 THEN 'WARNING' ELSE 'STABLE' END AS status,
    sum(reference_share) FILTER (bucket = '__MISSING__') AS reference_missing_rate,
    sum(current_share) FILTER (bucket = '__MISSING__') AS current_missing_rate,
    current_missing_rate - reference_missing_rate AS missing_rate_delta,
    row_number() OVER (PARTITION BY batch, is_input ORDER BY round(psi, 9) DESC, feature)::INT AS drift_rank
FROM compared_$input GROUP BY batch, current_rows, feature, feature_type
