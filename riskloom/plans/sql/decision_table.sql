-- uses: valid
SELECT model_key, decision, count(pd) AS row_count, count(*) FILTER (y = 1) AS default_count,
    row_count / sum(row_count) OVER (PARTITION BY model_key) AS row_share, avg(y) AS observed_default_rate,
    avg(pd) AS mean_pd, median(pd) AS median_pd, avg(credit_score) AS mean_score
FROM (SELECT DISTINCT model_key, unnest(['APPROVE', 'MANUAL_REVIEW', 'REJECT']) AS decision FROM valid)
LEFT JOIN valid USING (model_key, decision) GROUP BY model_key, decision
