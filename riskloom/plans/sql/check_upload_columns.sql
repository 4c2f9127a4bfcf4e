-- uses: upload_fields, data_columns
WITH files AS (
    SELECT upload_id, count(*) FILTER (is_filled AND NOT is_header) AS data_lines,
        coalesce(any_value(fields) FILTER (is_header), []) AS names
    FROM upload_fields GROUP BY upload_id
), roles AS (
    SELECT list(column_name) FILTER (is_primary) AS required,
        list(column_name) FILTER (NOT is_primary) || ['loan_to_income_ratio_fe', 'total_debt_to_income_ratio'] AS barred
    FROM data_columns
), lists AS (
    SELECT upload_id, data_lines,
        list_sort(list_distinct(list_filter(names, lambda n, i: list_position(names, n) < i))) AS duplicate_columns,
        list_sort(list_filter(required, lambda n: n NOT IN names)) AS missing_columns,
        list_sort(list_filter(barred, lambda n: n IN names)) AS forbidden_columns,
        list_sort(list_distinct(list_filter(names, lambda n: n NOT IN required AND n NOT IN barred))) AS extra_columns
    FROM files, roles
)
SELECT *, CASE WHEN data_lines = 0 THEN 'empty' WHEN duplicate_columns != [] THEN 'duplicate'
    WHEN missing_columns != [] THEN 'missing' WHEN forbidden_columns != [] THEN 'forbidden'
        ELSE 'accepted' END AS status
FROM lists
