-- uses: metrics(valid)
SELECT grp AS model_key, row_count, roc_auc, pr_auc, ks, brier, (r1 + r2 + r3 + r4) / 4 AS mean_rank,
    row_number() OVER (ORDER BY mean_rank, r1, r2, r4, grp)::INT AS overall_rank
FROM (
    SELECT *, rank() OVER (ORDER BY -round(roc_auc, 12)) AS r1, rank() OVER (ORDER BY -round(pr_auc, 12)) AS r2,
        rank() OVER (ORDER BY -round(ks, 12)) AS r3, rank() OVER (ORDER BY round(brier, 12)) AS r4
    FROM metrics_valid
)
