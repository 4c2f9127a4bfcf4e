-- uses: category_rates
SELECT feature, count(*) AS group_count, count(*) FILTER (NOT small_group) AS reliable_groups,
    if(reliable_groups >= 2, min(default_rate) FILTER (NOT small_group), NULL) AS min_default_rate,
    if(reliable_groups >= 2, max(default_rate) FILTER (NOT small_group), NULL) AS max_default_rate,
    max_default_rate - min_default_rate AS default_rate_spread,
    if(reliable_groups >= 2, max(abs(default_rate_gap)) FILTER (NOT small_group), NULL) AS max_abs_gap
FROM category_rates GROUP BY feature
