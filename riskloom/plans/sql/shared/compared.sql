-- Every bucket of the profile for every batch.
-- uses: reference_profile, monitored_cells($input)
WITH layout AS (
    SELECT feature, list(bucket) AS names, list(upper_edge) AS edges FROM reference_profile GROUP BY feature
), counts AS (
    SELECT batch, feature,
        CASE WHEN x IS NOT NULL THEN printf('bin_%02d', len(list_filter(edges, lambda edge: edge < x)))
            WHEN label IS NULL THEN '__MISSING__' WHEN label IN names THEN label ELSE '__OTHER__' END AS bucket,
        count(*) AS n
    FROM monitored_cells_$input JOIN layout USING (feature) GROUP BY 1, 2, 3
)
SELECT batch, current_rows, feature, feature_type, bucket, reference_share,
    coalesce(n, 0) / current_rows AS current_share,
    (greatest(current_share, 1e-6) - greatest(reference_share, 1e-6))
        * ln(greatest(current_share, 1e-6) / greatest(reference_share, 1e-6)) AS psi_term
FROM (SELECT batch, count(*) AS current_rows FROM $input GROUP BY batch) CROSS JOIN reference_profile
LEFT JOIN counts USING (batch, feature, bucket)
