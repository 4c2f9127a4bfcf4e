-- uses: messages
SELECT submitted_at::DATE AS submitted_on, count(*) AS messages,
    count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 86400000000) AS late_messages,
    count(*) - count(*) FILTER (isfinite(person_emp_length)) AS missing_employment,
    count(*) FILTER (isfinite(person_age) AND person_age NOT BETWEEN 20 AND 100) AS age_violations,
    count(*) FILTER (isfinite(person_emp_length)
        AND (person_emp_length < 0 OR (isfinite(person_age) AND person_emp_length > person_age - 14)))
        AS employment_violations,
    count(*) FILTER (isfinite(credit_utilization_ratio) AND credit_utilization_ratio NOT BETWEEN 0 AND 1)
        AS utilization_violations,
    if(age_violations + employment_violations + utilization_violations > 0, 'warning', 'passed') AS status
FROM messages GROUP BY submitted_on
