-- uses: cells
SELECT column_name, ordinal,
    EXISTS (FROM column_dictionary entry WHERE entry.column_name = cells.column_name) AS documented,
    (SELECT min(description) FROM column_dictionary entry WHERE entry.column_name = cells.column_name)
        AS business_meaning,
    avg((label IS NULL)::INT) AS missing_rate, if(is_text, count(DISTINCT label), count(DISTINCT x)) AS distinct_count,
    min(x) AS min_value, max(x) AS max_value,
    CASE WHEN is_text AND distinct_count <= 20 THEN list_sort(list_distinct(list(label))) END AS observed_values
FROM cells GROUP BY column_name, ordinal, is_text
