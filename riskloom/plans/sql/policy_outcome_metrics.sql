-- uses: valid
SELECT model_key, count(*) AS row_count, avg((decision = 'APPROVE')::INT) AS approval_rate,
    avg((decision = 'MANUAL_REVIEW')::INT) AS review_rate, avg((decision = 'REJECT')::INT) AS rejection_rate,
    avg(y) FILTER (decision = 'APPROVE') AS bad_rate_among_approved,
    coalesce(avg((decision != 'APPROVE')::INT) FILTER (y = 1), 0) AS captured_default_rate,
    coalesce(avg((decision = 'REJECT')::INT) FILTER (y = 1), 0) AS rejected_default_capture_rate,
    sum(CASE decision WHEN 'APPROVE' THEN 100 - 600 * y WHEN 'REJECT' THEN 20 * y - 20 ELSE -5 END) / 100
        AS total_utility,
    total_utility / row_count AS utility_per_applicant
FROM valid GROUP BY model_key
