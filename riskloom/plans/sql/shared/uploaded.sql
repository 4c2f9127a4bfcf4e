-- The typed rows of accepted uploads.
-- uses: upload_fields, data_columns
WITH accepted AS (
    SELECT upload_id, fields AS names FROM upload_fields
    WHERE is_header AND list_unique(fields) = len(fields)
        AND list_has_all(fields, (SELECT list(column_name) FROM data_columns WHERE is_primary))
), named AS (
    SELECT upload_id, line_no, list_contains(names, 'loan_status') AS is_reported, map(names, fields) AS t,
        map(names, list_transform(fields, lambda field: CASE
            WHEN regexp_full_match(field, ' *[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)? *')
                AND isfinite(TRY_CAST(field AS DOUBLE)) THEN field::DOUBLE END)) AS n
    FROM upload_fields JOIN accepted USING (upload_id) WHERE NOT is_header AND len(fields) = len(names)
)
SELECT upload_id, line_no, n['person_age'] AS person_age, n['person_income'] AS person_income,
    nullif(t['person_home_ownership'], '') AS person_home_ownership, n['person_emp_length'] AS person_emp_length,
    nullif(t['loan_intent'], '') AS loan_intent, n['loan_amnt'] AS loan_amnt,
    nullif(t['cb_person_default_on_file'], '') AS cb_person_default_on_file,
    n['cb_person_cred_hist_length'] AS cb_person_cred_hist_length, nullif(t['marital_status'], '') AS marital_status,
    nullif(t['education_level'], '') AS education_level, nullif(t['employment_type'], '') AS employment_type,
    n['loan_term_months'] AS loan_term_months, n['loan_to_income_ratio'] AS loan_to_income_ratio,
    n['other_debt'] AS other_debt, n['debt_to_income_ratio'] AS debt_to_income_ratio,
    n['open_accounts'] AS open_accounts, n['credit_utilization_ratio'] AS credit_utilization_ratio,
    n['past_delinquencies'] AS past_delinquencies, n['loan_status'] AS loan_status, is_reported, upload_id AS batch
FROM named
