-- uses: history
SELECT row_id, loan_amnt / nullif(person_income, 0) AS loan_to_income_ratio_fe,
    (other_debt + loan_amnt) / nullif(person_income, 0) AS total_debt_to_income_ratio,
    if(loan_to_income_ratio_fe >= 0.35, 1, 0) AS high_loan_to_income_flag
FROM history
