-- uses: scored(requested)
SELECT request_id, applicant_no, pd, credit_score, risk_grade, decision, loan_status FROM scored_requested
