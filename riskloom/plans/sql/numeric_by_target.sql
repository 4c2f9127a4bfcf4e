-- uses: main_cells
SELECT feature, y AS loan_status, count(x) AS present_count, count(*) - count(x) AS missing_count,
    avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
    median(x) AS median_value, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM main_cells WHERE y IN (0, 1) GROUP BY feature, y
