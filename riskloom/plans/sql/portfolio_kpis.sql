-- uses: scored(feed)
SELECT portfolio_id, count(*) AS total_applicants, avg(pd) AS mean_pd, median(pd) AS median_pd,
    avg(credit_score) AS average_credit_score, avg((decision = 'APPROVE')::INT) AS approval_rate,
    avg((decision = 'MANUAL_REVIEW')::INT) AS manual_review_rate, avg((decision = 'REJECT')::INT) AS rejection_rate
FROM scored_feed GROUP BY portfolio_id
