-- The history with null as the only way to be missing.
SELECT row_id, loan_status, open_accounts, loan_term_months, cb_person_cred_hist_length, past_delinquencies,
    nullif(COLUMNS(['client_id', 'person_home_ownership', 'loan_intent', 'loan_grade', 'cb_person_default_on_file',
        'gender', 'marital_status', 'education_level', 'country', 'state', 'city', 'employment_type']), ''),
    list_filter([COLUMNS(['person_age', 'person_income', 'person_emp_length', 'loan_amnt', 'loan_int_rate',
        'loan_percent_income', 'city_latitude', 'city_longitude', 'credit_utilization_ratio', 'other_debt',
        'loan_to_income_ratio', 'debt_to_income_ratio'])], lambda x: isfinite(x))[1]
FROM loan_applicants
