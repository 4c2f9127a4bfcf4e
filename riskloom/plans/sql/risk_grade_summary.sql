-- uses: percentiles(valid)
WITH cutoffs AS (
    SELECT feature AS model_key, max(q) FILTER (pct = 20) AS a,
        greatest(max(q) FILTER (pct = 40), nextafter(a, 2e0)) AS b,
        greatest(max(q) FILTER (pct = 60), nextafter(b, 2e0)) AS c,
        greatest(max(q) FILTER (pct = 80), nextafter(c, 2e0)) AS d
    FROM percentiles_valid GROUP BY feature
), grades AS (
    SELECT model_key, unnest(['A', 'B', 'C', 'D', 'E']) AS risk_grade, unnest([-1, a, b, c, d]) AS above,
        unnest([a, b, c, d, NULL]) AS upper_cutoff
    FROM cutoffs
), summary AS (
    SELECT g.model_key, g.risk_grade, upper_cutoff, count(pd) AS row_count,
        row_count / sum(row_count) OVER (PARTITION BY g.model_key) AS row_share, min(pd) AS min_pd,
        median(pd) AS median_pd, avg(pd) AS mean_pd, max(pd) AS max_pd, avg(credit_score) AS mean_score,
        sum(y) / count(y) AS observed_default_rate
    FROM grades g LEFT JOIN valid v ON v.model_key = g.model_key AND pd > above AND pd <= coalesce(upper_cutoff, 2)
    GROUP BY 1, 2, 3
)
SELECT *, model_key NOT IN (
    SELECT model_key FROM summary better JOIN summary worse USING (model_key)
    WHERE better.risk_grade < worse.risk_grade AND better.observed_default_rate > worse.observed_default_rate
) AS is_ordered
FROM summary
