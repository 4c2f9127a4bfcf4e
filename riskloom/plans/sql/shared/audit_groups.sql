-- uses: with_clients
WITH members AS (
    FROM (
        SELECT * REPLACE (printf('%.4f', city_latitude) AS city_latitude,
            printf('%.4f', city_longitude) AS city_longitude)
        FROM with_clients
    ) UNPIVOT INCLUDE NULLS (label FOR audit_variable IN (gender, country, state, city, city_latitude, city_longitude))
), rates AS (
    SELECT model_key, audit_variable, group_value, count(DISTINCT label) AS present_values, count(*) AS row_count,
        avg(y) AS observed_default_rate, avg(pd) AS mean_pd, avg((decision = 'APPROVE')::INT) AS approval_rate,
        avg((decision = 'MANUAL_REVIEW')::INT) AS review_rate, avg((decision = 'REJECT')::INT) AS rejection_rate,
        avg((decision = 'REJECT')::INT) FILTER (y = 1) AS default_capture_rate,
        avg((decision = 'REJECT')::INT) FILTER (y = 0) AS false_positive_rate
    FROM (SELECT *, coalesce(label, '<Missing>') AS group_value FROM members)
    GROUP BY model_key, audit_variable, ROLLUP (group_value)
)
SELECT own.* EXCLUDE (present_values), own.approval_rate - whole.approval_rate AS approval_gap,
    own.default_capture_rate - whole.default_capture_rate AS capture_gap,
    own.false_positive_rate - whole.false_positive_rate AS false_positive_gap
FROM rates own JOIN rates whole USING (model_key, audit_variable)
WHERE own.group_value IS NOT NULL AND whole.group_value IS NULL AND whole.present_values >= 2
