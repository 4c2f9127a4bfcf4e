-- uses: scored(feed)
SELECT portfolio_id, if(len(label) = 1, 'risk_grade', 'decision') AS dimension, label, label_order,
    count(*) FILTER (label IN (risk_grade, decision)) AS row_count, row_count / count(*) AS row_share
FROM scored_feed, (VALUES ('A', 1), ('B', 2), ('C', 3), ('D', 4), ('E', 5),
    ('APPROVE', 1), ('MANUAL_REVIEW', 2), ('REJECT', 3)) AS labels(label, label_order)
GROUP BY portfolio_id, label, label_order
