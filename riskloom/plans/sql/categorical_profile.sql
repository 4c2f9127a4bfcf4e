-- uses: category_counts, column_gaps, tokens
WITH spellings AS (
    SELECT column_name AS feature, raw, token, stands_in, count(*) AS n FROM tokens WHERE raw != '' GROUP BY ALL
), leaders AS (
    SELECT feature, list(category ORDER BY place) AS top_values, max(n) AS top_count, max(share) AS top_rate
    FROM category_counts WHERE place <= 5 GROUP BY feature
)
SELECT feature, missing_count, count(raw) AS distinct_count, top_values, top_count, top_rate,
    top_rate >= 0.95 AS dominant, count(*) FILTER (n * 100 < all_rows) AS rare_categories,
    count(DISTINCT token) AS normalized_distinct,
    sum(if(stands_in AND token NOT IN ('unknown', '-'), n, 0))::BIGINT AS encoded_missing_count,
    sum(if(token IN ('unknown', '-'), n, 0))::BIGINT AS review_token_count
FROM leaders JOIN column_gaps ON column_name = feature LEFT JOIN spellings USING (feature) GROUP BY ALL
