-- uses: book
SELECT portfolio_id, count(*) AS labeled_applications, avg(pd) AS mean_pd, avg(loan_status) AS observed_default_rate,
    mean_pd - observed_default_rate AS calibration_gap, avg((pd - loan_status) ^ 2) AS brier
FROM book WHERE loan_status IN (0, 1) GROUP BY portfolio_id
