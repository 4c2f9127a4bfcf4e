-- uses: metrics(valid)
SELECT DISTINCT model_key, pd, sum(y) OVER falling::BIGINT AS true_positives,
    sum(1 - y) OVER falling::BIGINT AS false_positives, true_positives / bads AS true_positive_rate,
    false_positives / goods AS false_positive_rate, avg(y) OVER falling AS precision_value
FROM valid JOIN metrics_valid USING (grp) WINDOW falling AS (PARTITION BY model_key ORDER BY pd DESC)
