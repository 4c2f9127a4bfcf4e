-- uses: cells
SELECT feature, coalesce(label, '<Missing>') AS category, count(*) AS row_count, sum(y)::BIGINT AS default_count,
    avg(y) AS default_rate, row_count / (SELECT count(*) FROM history WHERE loan_status IN (0, 1)) AS row_share,
    default_rate - (SELECT avg(loan_status) FROM history WHERE loan_status IN (0, 1)) AS default_rate_gap,
    row_count < 100 OR row_count * 200 < (SELECT count(*) FROM history WHERE loan_status IN (0, 1)) AS small_group
FROM cells WHERE is_feature AND is_text AND y IN (0, 1) GROUP BY feature, category
