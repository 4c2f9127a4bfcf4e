-- uses: scored(messages), latest_outcomes
SELECT application_id, message_id, portfolio_id, count(*) OVER own AS versions, pd, credit_score, risk_grade, decision,
    loan_status
FROM scored_messages LEFT JOIN latest_outcomes USING (application_id) WINDOW own AS (PARTITION BY application_id)
QUALIFY row_number() OVER (own ORDER BY submitted_at DESC, message_id DESC) = 1
