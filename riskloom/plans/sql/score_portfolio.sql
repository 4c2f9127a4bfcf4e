-- uses: scored(feed)
SELECT message_id, application_id, portfolio_id, pd, credit_score, risk_grade, decision FROM scored_feed
