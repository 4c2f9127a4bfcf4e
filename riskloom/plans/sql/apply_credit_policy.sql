-- uses: decided
SELECT score_id, model_key, pd, credit_score, risk_grade, decision FROM decided
