-- The metrics of pd against y for each grp with both classes, from the ranks of single rows.
-- uses: $input
SELECT grp, count(*) AS row_count, sum(y) AS bads, row_count - bads AS goods,
    (sum(mid_rank * y) - bads * (bads + 1) / 2) / (bads * goods) AS roc_auc,
    avg(precision_here) FILTER (y = 1) AS pr_auc, max(abs(gap)) AS ks, 2 * roc_auc - 1 AS gini,
    avg((pd - y) ^ 2) AS brier
FROM (
    SELECT grp, pd, y, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(y) OVER (PARTITION BY grp ORDER BY pd DESC) AS precision_here,
        sum(y) OVER rising / nullif(sum(y) OVER whole, 0)
            - sum(1 - y) OVER rising / nullif(sum(1 - y) OVER whole, 0) AS gap
    FROM $input WHERE y IN (0, 1) WINDOW whole AS (PARTITION BY grp), rising AS (PARTITION BY grp ORDER BY pd)
    QUALIFY min(y) OVER whole < max(y) OVER whole
)
GROUP BY grp
