-- uses: scored(uploaded)
SELECT upload_id, line_no, pd, credit_score, risk_grade, decision FROM scored_uploaded
