-- uses: column_gaps
SELECT column_name,
    CASE WHEN column_name = 'loan_status' THEN 'target' WHEN column_name = 'client_id' THEN 'identifier'
        WHEN is_leakage THEN 'potential_post_underwriting' WHEN is_proxy THEN 'audit_only_sensitive_or_proxy'
        WHEN NOT is_primary THEN 'redundant_derived_feature' WHEN column_name LIKE '%ratio' THEN 'derived_feature'
        ELSE 'application_time_feature' END AS role,
    CASE WHEN NOT is_feature THEN 'not_feature' WHEN is_leakage THEN 'high' WHEN is_proxy THEN 'policy_review'
        WHEN is_primary THEN 'low' ELSE 'redundancy_review' END AS leakage_risk,
    is_primary AS include_primary, is_primary OR is_leakage AS include_extended, is_proxy AS include_audit_only,
    missing_rate
FROM data_columns JOIN column_gaps USING (column_name)
