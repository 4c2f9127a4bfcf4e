-- uses: cells
SELECT feature, count(x) AS present_count, count(*) - count(x) AS missing_count, min(x) AS min_value,
    quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
    quantile_cont(x, 0.99) AS p99, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0
        ELSE avg(d ^ 3) / avg(d ^ 2) ^ 1.5 * sqrt(count(x) * (count(x) - 1)) / (count(x) - 2) END AS skewness,
    count(*) FILTER (x = 0) AS zero_count, count(*) FILTER (x < 0) AS negative_count,
    CASE WHEN skewness IS NULL THEN 'unknown' WHEN abs(skewness) >= 2 THEN 'strong_skew'
        WHEN abs(skewness) >= 1 THEN 'moderate_skew' ELSE 'roughly_symmetric' END AS skew_class,
    coalesce(p99 != 0 AND abs(max_value / p99) >= 5, false) AS extreme_tail
FROM (SELECT feature, x, x - avg(x) OVER (PARTITION BY feature) AS d FROM cells WHERE is_feature AND NOT is_text)
GROUP BY feature
