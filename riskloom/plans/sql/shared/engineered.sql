-- The 31 model features, with the untouched row in original.
-- uses: $input
WITH present AS (
    SELECT source AS original, cb_person_cred_hist_length, loan_term_months, open_accounts, past_delinquencies,
        nullif(COLUMNS(['person_home_ownership', 'loan_intent', 'cb_person_default_on_file', 'marital_status',
            'education_level', 'employment_type']), ''),
        list_filter([COLUMNS(['person_age', 'person_income', 'person_emp_length', 'loan_amnt', 'loan_to_income_ratio',
            'other_debt', 'debt_to_income_ratio', 'credit_utilization_ratio'])], lambda x: isfinite(x))[1]
    FROM $input source
), aged AS (
    SELECT *, CASE WHEN person_age BETWEEN 20 AND 100 THEN person_age END AS age FROM present
)
SELECT original, age AS person_age, person_income, person_home_ownership,
    CASE WHEN person_emp_length >= 0 AND (age IS NULL OR person_emp_length <= age - 14)
        THEN person_emp_length END AS person_emp_length,
    loan_intent, loan_amnt, cb_person_default_on_file, cb_person_cred_hist_length, marital_status, education_level,
    employment_type, loan_term_months, loan_to_income_ratio, other_debt, debt_to_income_ratio, open_accounts,
    credit_utilization_ratio, past_delinquencies,
    (aged.person_emp_length IS NULL)::INT AS person_emp_length_missing_flag,
    other_debt / nullif(person_income, 0) AS existing_debt_to_income_ratio,
    loan_amnt / nullif(loan_term_months, 0) AS loan_amount_per_month,
    if(loan_to_income_ratio >= 0.35, 1, 0) AS high_loan_to_income_flag,
    if(debt_to_income_ratio >= 0.40, 1, 0) AS high_debt_to_income_flag,
    if(existing_debt_to_income_ratio >= 0.30, 1, 0) AS high_existing_debt_to_income_flag,
    if(cb_person_default_on_file = 'Y', 1, 0) AS previous_default_flag,
    if(past_delinquencies > 0, 1, 0) AS past_delinquency_flag,
    if(cb_person_cred_hist_length <= 2, 1, 0) AS thin_credit_history_flag,
    if(credit_utilization_ratio >= 0.80, 1, 0) AS high_credit_utilization_flag,
    loan_to_income_ratio * previous_default_flag AS loan_to_income_x_previous_default,
    debt_to_income_ratio * past_delinquency_flag AS debt_to_income_x_past_delinquency,
    cb_person_cred_hist_length * credit_utilization_ratio AS credit_history_x_credit_utilization
FROM aged
