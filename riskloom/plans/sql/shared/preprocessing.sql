-- uses: feature_maps(applicants), data_columns
WITH facts AS (
    SELECT *, coalesce(is_text, false) AS textual, CASE WHEN NOT textual THEN label::DOUBLE END AS x
    FROM (
        SELECT unnest(map_keys(features)) AS feature, unnest(map_values(features)) AS label,
            unnest(range(31)) AS feature_no
        FROM feature_maps_applicants WHERE original.loan_status IN (0, 1)
    ) LEFT JOIN data_columns ON column_name = feature
), filled AS (
    SELECT *, CASE WHEN NOT textual THEN coalesce(median(x) OVER (PARTITION BY feature), 0) END AS fill_number,
        count(label) OVER (PARTITION BY feature, label) AS frequency
    FROM facts
)
SELECT feature_no, feature, if(textual, 'categorical', 'numeric') AS feature_type,
    count(*) - count(label) AS null_count, fill_number, avg(coalesce(x, fill_number)) AS center,
    CASE WHEN textual THEN NULL WHEN min(x) < max(x) THEN stddev_pop(coalesce(x, fill_number)) ELSE 1 END AS scale,
    CASE WHEN textual THEN first(label ORDER BY frequency DESC, label) END AS fill_text,
    CASE WHEN textual THEN list_sort(list_distinct(list(label))) END AS levels
FROM filled GROUP BY feature_no, feature, textual, fill_number
