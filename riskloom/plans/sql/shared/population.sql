SELECT *, 0 AS batch FROM loan_applicants
