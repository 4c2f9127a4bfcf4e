-- Each row with the frozen model's four outputs, by walking every tree node by node.
-- uses: feature_maps($input)
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM feature_maps_$input
), facts AS MATERIALIZED (
    SELECT *, TRY_CAST(label AS DOUBLE) AS x
    FROM (SELECT row_no, unnest(map_keys(features)) AS feature, unnest(map_values(features)) AS label FROM numbered)
), tree_nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, max_depth := 2) FROM model_trees
), walk AS (
    SELECT row_no, tree_id, 0 AS node FROM numbered, model_trees
    UNION ALL
    SELECT row_no, tree_id,
        CASE WHEN label IS NULL THEN null_node WHEN x <= threshold OR label = category THEN yes_node ELSE no_node END
    FROM (SELECT * FROM walk JOIN tree_nodes USING (tree_id, node) OFFSET 0) JOIN facts USING (row_no, feature)
), raw AS (
    SELECT row_no, 1 / (1 + exp(-sum(margin))) AS raw_pd FROM walk JOIN tree_nodes USING (tree_id, node) GROUP BY row_no
), segments AS (
    SELECT raw_pd AS x0, calibrated_pd AS y0, lead(raw_pd) OVER knots AS x1, lead(calibrated_pd) OVER knots AS y1
    FROM model_calibration WINDOW knots AS (ORDER BY raw_pd)
    UNION ALL SELECT -1, min(calibrated_pd), NULL, NULL FROM model_calibration
)
SELECT unnest(original), coalesce(y0 + (y1 - y0) / (x1 - x0) * (raw_pd - x0), y0) AS pd,
    CASE pd WHEN 0 THEN 850 WHEN 1 THEN 300 ELSE least(850, greatest(300, 575 + 72 * ln((1 - pd) / pd))) END
        AS credit_score,
    CASE WHEN pd <= 0.011013215859030838e0 THEN 'A' WHEN pd <= 0.040194884287454324e0 THEN 'B'
        WHEN pd <= 0.10752688172043011e0 THEN 'C' WHEN pd <= 0.3641025641025641e0 THEN 'D' ELSE 'E' END AS risk_grade,
    CASE WHEN pd < 0.20789473684210527e0 THEN 'APPROVE' WHEN pd >= 0.71875 THEN 'REJECT' ELSE 'MANUAL_REVIEW' END
        AS decision
FROM raw ASOF JOIN segments ON raw_pd >= x0 JOIN numbered USING (row_no)
