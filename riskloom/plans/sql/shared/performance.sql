-- uses: reported($input), metrics(reported_$input)
WITH batches AS (
    SELECT batch, count(*) FILTER (is_reported) AS labeled_rows, avg(pd) FILTER (is_reported) AS predicted,
        CASE WHEN labeled_rows = 0 THEN 'labels_unavailable' WHEN labeled_rows < 20 THEN 'insufficient_labels'
            WHEN list_sort(list(DISTINCT coalesce(loan_status, 2)) FILTER (is_reported)) = [0, 1] THEN 'available'
            ELSE 'invalid_labels' END AS performance_status
    FROM scored_$input GROUP BY batch
)
SELECT batch, performance_status, labeled_rows, roc_auc, pr_auc, ks, gini, brier,
    bads / row_count AS observed_default_rate, if(grp IS NULL, NULL, predicted) AS mean_pd,
    mean_pd - observed_default_rate AS calibration_gap
FROM batches LEFT JOIN metrics_reported_$input ON grp = batch AND performance_status = 'available'
