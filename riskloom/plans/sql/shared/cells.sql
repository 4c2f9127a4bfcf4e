-- One row per cell of the history: as text in label and, if numeric, in x. Both are null if missing.
-- uses: history, data_columns
SELECT row_id, y, data_columns.*, column_name AS feature, label, CASE WHEN NOT is_text THEN label::DOUBLE END AS x
FROM (SELECT row_id, loan_status AS y, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM history)
    UNPIVOT INCLUDE NULLS (label FOR column_name IN (COLUMNS(* EXCLUDE (row_id, y))))
JOIN data_columns USING (column_name)
