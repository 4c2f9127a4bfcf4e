-- uses: history
SELECT row_id, rule_name, raw.client_id, h.person_age, h.person_emp_length,
    CASE WHEN rule_name = 'employment_vs_age' THEN h.person_age - 14 END AS years_possible_to_work,
    h.person_emp_length - years_possible_to_work AS years_over_limit
FROM history h JOIN loan_applicants raw USING (row_id),
    unnest(['age_range', 'employment_vs_age', 'employment_not_evaluable']) AS rules(rule_name)
WHERE CASE rule_name
    WHEN 'age_range' THEN h.person_age NOT BETWEEN 20 AND 100
    WHEN 'employment_vs_age'
        THEN h.person_age BETWEEN 20 AND 100 AND h.person_emp_length NOT BETWEEN 0 AND h.person_age - 14
    ELSE h.person_age NOT BETWEEN 20 AND 100 AND h.person_emp_length IS NOT NULL END
