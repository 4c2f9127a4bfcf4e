-- Handed-in probabilities within 0-1, under the frozen policy.
SELECT *,
    CASE pd WHEN 0 THEN 850 WHEN 1 THEN 300 ELSE least(850, greatest(300, 575 + 72 * ln((1 - pd) / pd))) END
        AS credit_score,
    CASE WHEN pd <= 0.011013215859030838e0 THEN 'A' WHEN pd <= 0.040194884287454324e0 THEN 'B'
        WHEN pd <= 0.10752688172043011e0 THEN 'C' WHEN pd <= 0.3641025641025641e0 THEN 'D' ELSE 'E' END AS risk_grade,
    CASE WHEN pd < 0.20789473684210527e0 THEN 'APPROVE' WHEN pd >= 0.71875 THEN 'REJECT' ELSE 'MANUAL_REVIEW' END
        AS decision
FROM backtest_scores WHERE pd BETWEEN 0 AND 1
