SELECT * FROM loan_applicants
