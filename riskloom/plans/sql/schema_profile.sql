-- uses: cells
SELECT column_name,
    CASE WHEN column_name = 'loan_status' THEN 'target' WHEN column_name = 'client_id' THEN 'identifier'
        WHEN count(DISTINCT label) = 2 THEN 'boolean-like' WHEN is_text THEN 'categorical' ELSE 'numeric' END
        AS variable_type,
    count(label) AS present_count, count(*) - count(label) AS missing_count, missing_count / count(*) AS missing_rate,
    if(is_text, count(DISTINCT label), count(DISTINCT x)) AS distinct_count,
    is_text AND column_name != 'client_id' AND distinct_count > 20 AS high_cardinality,
    list_transform(coalesce(list_sort(list(DISTINCT {'x': x, 'label': if(x = 0, ltrim(label, '-'), label)})
        FILTER (label IS NOT NULL))[:5], []), lambda cell: cell.label) AS sample_values
FROM cells GROUP BY column_name, is_text
