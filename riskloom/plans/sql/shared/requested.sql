-- The applicants of accepted requests.
-- uses: request_verdicts
SELECT request_id, request_id AS batch, route, applicant_no::INT AS applicant_no, labels[applicant_no] AS loan_status,
    labels IS NOT NULL AS is_reported,
    unnest(from_json(entry, '{"person_age": "DOUBLE", "person_income": "DOUBLE", "person_home_ownership": "VARCHAR",
        "person_emp_length": "DOUBLE", "loan_intent": "VARCHAR", "loan_amnt": "DOUBLE",
        "cb_person_default_on_file": "VARCHAR", "cb_person_cred_hist_length": "DOUBLE", "marital_status": "VARCHAR",
        "education_level": "VARCHAR", "employment_type": "VARCHAR", "loan_term_months": "DOUBLE",
        "loan_to_income_ratio": "DOUBLE", "other_debt": "DOUBLE", "debt_to_income_ratio": "DOUBLE",
        "open_accounts": "DOUBLE", "credit_utilization_ratio": "DOUBLE", "past_delinquencies": "DOUBLE"}'))
FROM (
    SELECT request_id, route, from_json(doc -> '$.labels', '["BIGINT"]') AS labels, unnest(entries) AS entry,
        generate_subscripts(entries, 1) AS applicant_no
    FROM request_verdicts WHERE status = 'accepted'
)
