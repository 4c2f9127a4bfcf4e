-- uses: category_counts
SELECT *, sum(row_count) OVER (PARTITION BY feature, display_category)::BIGINT AS display_count
FROM (
    SELECT feature, category, n AS row_count, share AS row_share,
        if(place <= 14 OR count(*) OVER (PARTITION BY feature) <= 15, category, 'Other') AS display_category
    FROM category_counts
)
