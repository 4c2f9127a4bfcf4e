SELECT loan_status, count(*) AS row_count, row_count / (SELECT count(*) FROM loan_applicants) AS row_share,
    coalesce(loan_status, 2) IN (0, 1) AS is_label
FROM loan_applicants GROUP BY loan_status
