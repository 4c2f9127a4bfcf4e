-- uses: decided
SELECT model_key, count(*) AS row_count, min(pd) AS min_pd, median(pd) AS median_pd, max(pd) AS max_pd,
    min(credit_score) AS min_score, median(credit_score) AS median_score, max(credit_score) AS max_score,
    CASE WHEN min_score < max_score THEN corr(pd, credit_score) END AS pd_score_correlation,
    coalesce(max(rise), 0) <= 1e-9 AS is_monotonic
FROM (SELECT *, credit_score - lag(credit_score) OVER (PARTITION BY model_key ORDER BY pd) AS rise FROM decided)
GROUP BY model_key
