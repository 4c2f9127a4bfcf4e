-- uses: monitored_cells(population), percentiles(monitored_cells_population)
WITH features AS (
    SELECT feature, textual, count(*) AS all_rows, avg(x) AS mean_value, median(x) AS median_value,
        list_distinct(list(label) || ['__MISSING__', if(textual, '__OTHER__', NULL)] || CASE feature
            WHEN 'risk_grade' THEN ['A', 'B', 'C', 'D', 'E']
            WHEN 'decision' THEN ['APPROVE', 'MANUAL_REVIEW', 'REJECT'] ELSE [] END) AS names,
        (SELECT coalesce(list_sort(list(DISTINCT q))[2:-2], []) FROM percentiles_monitored_cells_population deciles
            WHERE deciles.feature = own.feature AND pct % 10 = 0) AS edges
    FROM monitored_cells_population own GROUP BY feature, textual
), buckets AS (
    SELECT feature, unnest(names) AS bucket, NULL::DOUBLE AS lower_edge, NULL::DOUBLE AS upper_edge
    FROM features
    UNION ALL
    SELECT feature, printf('bin_%02d', i), edges[i], edges[i + 1]
    FROM (SELECT *, unnest(range(len(edges) + 1)) AS i FROM features WHERE NOT textual)
), counts AS (
    SELECT feature, coalesce(label, if(x IS NULL, '__MISSING__',
        printf('bin_%02d', len(list_filter(edges, lambda edge: edge < x))))) AS bucket, count(*) AS n
    FROM monitored_cells_population JOIN features USING (feature) GROUP BY 1, 2
)
SELECT feature, bucket, if(textual, 'categorical', 'numeric') AS feature_type, lower_edge, upper_edge,
    coalesce(n, 0) / all_rows AS reference_share, mean_value, median_value
FROM buckets JOIN features USING (feature) LEFT JOIN counts USING (feature, bucket)
