-- uses: numeric_summary, rule_hits
SELECT feature,
    list_filter([if(missing_count > 0, 'has_missing', NULL), if(skew_class LIKE '%skew', skew_class, NULL),
        if(extreme_tail, 'extreme_tail', NULL), if(negative_count > 0, 'has_negatives', NULL),
        if(is_leakage, 'potential_leakage', NULL), if(is_proxy, 'sensitive_or_proxy', NULL)],
        lambda note: note IS NOT NULL) || coalesce(broken, []) AS review_notes,
    len(review_notes) > 0 AS needs_review
FROM numeric_summary JOIN data_columns ON column_name = feature
LEFT JOIN (
    SELECT feature, list_sort(list(DISTINCT rule_name)) AS broken
    FROM rule_hits WHERE hit AND rule_name != 'above_p99' GROUP BY feature
) USING (feature)
