-- uses: drift(portfolios)
WITH sides AS (
    SELECT is_reference, batch, feature, avg(x) AS mean, median(x) AS middle,
        avg((label = 'APPROVE')::INT) FILTER (feature = 'decision') AS approved,
        avg((label = 'MANUAL_REVIEW')::INT) FILTER (feature = 'decision') AS reviewed,
        avg((label = 'REJECT')::INT) FILTER (feature = 'decision') AS rejected
    FROM (
        SELECT true AS is_reference, * FROM monitored_cells_population
        UNION ALL SELECT false, * FROM monitored_cells_portfolios
    ) GROUP BY ALL
)
SELECT d.batch AS portfolio_id, d.feature AS output_name, psi, status, r.mean AS reference_mean, c.mean AS current_mean,
    r.middle AS reference_median, c.middle AS current_median, r.approved AS reference_approval_rate,
    c.approved AS current_approval_rate, r.reviewed AS reference_review_rate, c.reviewed AS current_review_rate,
    r.rejected AS reference_rejection_rate, c.rejected AS current_rejection_rate
FROM drift_portfolios d
JOIN sides r ON r.is_reference AND r.feature = d.feature
JOIN sides c ON NOT c.is_reference AND c.feature = d.feature AND c.batch = d.batch
WHERE NOT is_input
