-- uses: category_spreads
SELECT *, group_count - reliable_groups AS small_groups,
    row_number() OVER (ORDER BY default_rate_spread DESC NULLS LAST, feature)::INT AS review_rank
FROM category_spreads WHERE feature IN ('gender', 'country', 'state', 'city')
