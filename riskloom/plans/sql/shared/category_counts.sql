-- uses: cells
SELECT feature, coalesce(label, '<Missing>') AS category, count(*) AS n,
    n / (SELECT count(*) FROM loan_applicants) AS share,
    row_number() OVER (PARTITION BY feature ORDER BY n DESC, category) AS place
FROM cells WHERE is_feature AND is_text GROUP BY feature, category
