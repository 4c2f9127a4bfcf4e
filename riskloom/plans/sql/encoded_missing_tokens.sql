-- uses: tokens
SELECT column_name, token, count(*) AS row_count, row_count / (SELECT count(*) FROM loan_applicants) AS row_share,
    token IN ('unknown', '-') AS needs_review
FROM tokens WHERE stands_in GROUP BY column_name, token
