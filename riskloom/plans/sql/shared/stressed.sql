SELECT * REPLACE (
    CASE WHEN scenario LIKE 'income%' AND isfinite(person_income)
        THEN greatest(1, person_income * if(scenario = 'income_down_10', 0.9e0, 0.8e0))
        ELSE person_income END AS person_income,
    if(scenario = 'debt_burden_up_10' AND isfinite(other_debt), greatest(0, other_debt * 1.1e0), other_debt)
        AS other_debt,
    if(scenario = 'credit_utilization_up' AND isfinite(credit_utilization_ratio),
        least(1, greatest(0, credit_utilization_ratio + 0.1e0)), credit_utilization_ratio) AS credit_utilization_ratio,
    if(scenario = 'past_delinquency_shock' AND past_delinquencies IS NOT NULL,
        greatest(0, past_delinquencies + 1e0), past_delinquencies) AS past_delinquencies)
FROM application_feed, unnest(['baseline', 'income_down_10', 'income_down_20', 'debt_burden_up_10',
    'credit_utilization_up', 'past_delinquency_shock']) AS scenarios(scenario)
