-- uses: category_spreads
SELECT category_spreads.*, is_leakage, is_proxy,
    row_number() OVER (ORDER BY max_abs_gap DESC NULLS LAST, default_rate_spread DESC, feature)::INT AS driver_rank
FROM category_spreads JOIN data_columns ON column_name = feature
