-- The 29 data columns with their position and role.
SELECT column_name, ordinal::INT AS ordinal, column_type = 'VARCHAR' AS is_text,
    column_name NOT IN ('client_id', 'loan_status') AS is_feature,
    column_name IN ('loan_grade', 'loan_int_rate') AS is_leakage,
    column_name IN ('gender', 'country', 'state', 'city', 'city_latitude', 'city_longitude') AS is_proxy,
    is_feature AND NOT is_leakage AND NOT is_proxy AND column_name != 'loan_percent_income' AS is_primary
FROM (SELECT *, row_number() OVER () - 1 AS ordinal FROM (DESCRIBE loan_applicants))
WHERE column_name != 'row_id'
