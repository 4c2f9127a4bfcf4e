-- uses: cells
WITH numbers AS (SELECT row_id, feature, ordinal, x FROM cells WHERE is_feature AND NOT is_text)
SELECT a.feature AS feature_1, b.feature AS feature_2, count(a.x + b.x) AS complete_rows,
    CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
        THEN corr(a.x, b.x) END AS correlation,
    CASE WHEN abs(correlation) >= 0.95 THEN 'very_strong_linear' WHEN abs(correlation) >= 0.8 THEN 'strong_linear'
        WHEN abs(correlation) >= 0.5 THEN 'moderate_linear' WHEN abs(correlation) >= 0.3 THEN 'weak_linear'
        WHEN correlation IS NOT NULL THEN 'very_weak_linear' END AS strength,
    CASE WHEN coalesce(abs(correlation), 0) < 0.8 THEN NULL
        WHEN feature_1 = 'loan_percent_income' AND feature_2 = 'loan_to_income_ratio' THEN 'strong_candidate'
        WHEN abs(correlation) >= 0.95 THEN 'review_high_corr' ELSE 'monitor' END AS redundancy
FROM numbers a JOIN numbers b ON a.row_id = b.row_id AND a.ordinal < b.ordinal GROUP BY 1, 2
