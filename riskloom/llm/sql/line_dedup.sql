WITH lines AS (
  SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
  FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
), spread AS (
  SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare,
    bare != '' AND count(DISTINCT [source]) OVER (PARTITION BY bare) >= 5 AS is_shared
  FROM lines
), cleaned AS (
  SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_shared) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_shared), '') AS kept_text
  FROM spread GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, coalesce(kept_text, text) AS text
FROM documents LEFT JOIN cleaned USING (doc_id)
