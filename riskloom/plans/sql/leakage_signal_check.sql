-- uses: category_rates, percentiles(labelled_rates)
WITH edges AS (
    SELECT DISTINCT q FROM percentiles_labelled_rates
    WHERE pct % 20 = 0 AND q > (SELECT min(x) FROM labelled_rates) AND q < (SELECT max(x) FROM labelled_rates)
), signal AS (
    SELECT median(x) FILTER (y = 1) - median(x) FILTER (y = 0) AS gap, gap / nullif(stddev_samp(x), 0) AS standardized
    FROM labelled_rates
)
SELECT feature, category AS bucket, row_count, default_count, default_rate,
    (SELECT max(default_rate) - min(default_rate) FROM category_rates
        WHERE feature = 'loan_grade' AND row_count >= 100 HAVING count(*) >= 2) AS signal_value,
    NULL::DOUBLE AS standardized_signal
FROM category_rates WHERE feature = 'loan_grade'
UNION ALL
SELECT feature, bucket, count(*), sum(y)::BIGINT, avg(y), gap, standardized
FROM (SELECT *, 'q' || (SELECT 1 + count(*) FROM edges WHERE q < x) AS bucket FROM labelled_rates), signal GROUP BY ALL
