-- Every pair of distinct deciles, tried on every score.
-- uses: percentiles($input)
WITH grid AS (
    SELECT feature AS model_key, q, row_number() OVER (PARTITION BY feature ORDER BY q)::INT AS place
    FROM (SELECT DISTINCT feature, q FROM percentiles_$input WHERE pct % 10 = 0 AND pct BETWEEN 10 AND 90)
), tried AS (
    SELECT model_key, a.place AS approve_no, r.place AS reject_no, a.q AS approve_threshold, r.q AS reject_threshold,
        count(*) FILTER (pd < a.q) / count(*) AS approval_rate,
        count(*) FILTER (pd >= a.q AND pd < r.q) / count(*) AS review_rate,
        count(*) FILTER (pd >= r.q) / count(*) AS rejection_rate,
        sum(y) FILTER (pd < a.q) / count(*) FILTER (pd < a.q) AS bad_rate_among_approved,
        count(*) FILTER (y = 1 AND pd >= a.q) / nullif(sum(y), 0) AS captured_default_rate,
        sum(CASE WHEN pd < a.q THEN 100 - 600 * y WHEN pd >= r.q THEN 20 * y - 20 ELSE -5 END) / (100 * count(*))
            AS utility_per_applicant,
        list_filter([if(approval_rate BETWEEN 0.2 AND 0.85, NULL, 'approval_rate_ok'),
            if(review_rate <= 0.45, NULL, 'review_rate_ok'),
            if(rejection_rate BETWEEN 0.05 AND 0.6, NULL, 'rejection_rate_ok'),
            if(bad_rate_among_approved > sum(y) / count(*), 'approved_bad_rate_ok', NULL)],
            lambda name: name IS NOT NULL) AS failed_constraints
    FROM grid a JOIN grid r USING (model_key) JOIN $input USING (model_key)
    WHERE a.place < r.place GROUP BY 1, 2, 3, 4, 5
)
SELECT *, row_number() OVER (PARTITION BY model_key ORDER BY failed_constraints != [], utility_per_applicant DESC,
    bad_rate_among_approved, captured_default_rate DESC, review_rate, approve_no, reject_no) = 1 AS selected
FROM tried
