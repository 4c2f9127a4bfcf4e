-- uses: cells
SELECT group_name, count(*) FILTER (belongs) AS column_count,
    coalesce(list(column_name ORDER BY ordinal) FILTER (belongs), []) AS column_names
FROM (
    SELECT column_name, ordinal, column_name = 'client_id' AS identifier, column_name = 'loan_status' AS target,
        is_feature AS features, is_feature AND NOT is_text AS "numeric", is_feature AND is_text AS categorical,
        is_feature AND count(DISTINCT label) = 2 AS binary_like,
        is_feature AND is_text AND count(DISTINCT label) > 20 AS high_cardinality,
        is_leakage AS potential_leakage, is_proxy AS sensitive_or_proxy
    FROM cells GROUP BY column_name, ordinal, is_feature, is_text, is_leakage, is_proxy
) UNPIVOT (belongs FOR group_name IN (COLUMNS(* EXCLUDE (column_name, ordinal))))
GROUP BY group_name
