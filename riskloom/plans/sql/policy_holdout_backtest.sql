-- uses: candidates(development), holdout
SELECT model_key, approve_threshold, reject_threshold, utility_per_applicant AS development_utility,
    count(pd) AS holdout_rows, avg((pd < approve_threshold)::INT) AS approval_rate,
    avg((pd >= approve_threshold AND pd < reject_threshold)::INT) AS review_rate,
    avg((pd >= reject_threshold)::INT) AS rejection_rate,
    avg(y) FILTER (pd < approve_threshold) AS bad_rate_among_approved,
    avg((pd >= approve_threshold)::INT) FILTER (y = 1) AS captured_default_rate,
    avg(CASE WHEN pd < approve_threshold THEN 100 - 600 * y WHEN pd >= reject_threshold THEN 20 * y - 20
        WHEN pd IS NOT NULL THEN -5 END) / 100 AS holdout_utility
FROM candidates_development LEFT JOIN holdout USING (model_key) WHERE selected GROUP BY 1, 2, 3, 4
