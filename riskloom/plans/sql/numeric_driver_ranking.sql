-- uses: main_cells
SELECT feature, median(x) FILTER (y = 1) AS default_median, median(x) FILTER (y = 0) AS non_default_median,
    default_median - non_default_median AS median_diff, avg(x) FILTER (y = 1) - avg(x) FILTER (y = 0) AS mean_diff,
    median_diff / nullif(abs(non_default_median), 0) AS median_lift,
    median_diff / nullif(stddev_samp(x), 0) AS standardized_diff,
    row_number() OVER (ORDER BY abs(standardized_diff) DESC NULLS LAST, feature)::INT AS driver_rank
FROM main_cells GROUP BY feature HAVING median_diff IS NOT NULL
