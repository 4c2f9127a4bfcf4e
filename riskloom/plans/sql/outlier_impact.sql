-- uses: rule_hits
SELECT rule_name, feature, count(*) FILTER (hit) AS affected_rows, affected_rows / count(*) AS affected_rate,
    avg(y) FILTER (hit AND y IN (0, 1)) AS default_rate
FROM rule_hits GROUP BY rule_name, feature
