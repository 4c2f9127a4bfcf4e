-- uses: cells
WITH bands AS (
    SELECT feature, band_no, if(feature = 'person_income', ['-inf'::DOUBLE, 25000, 50000, 75000, 100000, 'inf'],
        ['-inf'::DOUBLE, 0.1, 0.2, 0.3, 0.4, 'inf']) AS cuts
    FROM unnest(['person_income', 'loan_to_income_ratio', 'debt_to_income_ratio']) AS f(feature),
        range(1, 6) AS b(band_no)
), placed AS (
    SELECT feature, band_no, y, x > cuts[band_no] AND x <= cuts[band_no + 1] AS inside
    FROM bands LEFT JOIN (FROM cells WHERE y IN (0, 1)) USING (feature)
)
SELECT feature, band_no::INT AS band_no, count(*) FILTER (inside) AS row_count,
    count(*) FILTER (inside AND y = 1) AS default_count, default_count / nullif(row_count, 0) AS default_rate,
    row_count / nullif(count(y), 0) AS row_share, default_rate - avg(y) AS default_rate_gap,
    last(default_rate) OVER across - first(default_rate) OVER across AS end_to_end_delta
FROM placed GROUP BY feature, band_no
WINDOW across AS (PARTITION BY feature ORDER BY band_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
