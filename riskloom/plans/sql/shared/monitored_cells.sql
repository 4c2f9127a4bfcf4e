-- One row per batch, scored row and monitored feature: a number in x or text in label, null if missing.
-- uses: scored($input), data_columns
SELECT batch, feature, coalesce(is_text, feature IN ('risk_grade', 'decision')) AS textual,
    CASE WHEN textual THEN nullif(raw, '') END AS label,
    CASE WHEN NOT textual AND isfinite(TRY_CAST(raw AS DOUBLE)) THEN raw::DOUBLE END AS x
FROM (SELECT batch, COLUMNS(* EXCLUDE (batch))::VARCHAR FROM scored_$input)
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (batch))))
LEFT JOIN data_columns ON column_name = feature
WHERE is_primary OR feature IN ('pd', 'credit_score', 'risk_grade', 'decision')
