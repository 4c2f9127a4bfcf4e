-- uses: cells
SELECT feature, x, y FROM cells
WHERE feature IN ('person_age', 'person_income', 'person_emp_length', 'loan_amnt', 'loan_int_rate',
    'loan_percent_income', 'loan_to_income_ratio', 'debt_to_income_ratio', 'credit_utilization_ratio',
    'past_delinquencies', 'other_debt')
