-- Every line split into its fields, which are null if the quoting is broken.
WITH lines AS (
    SELECT upload_id, line_no, line_no = min(line_no) OVER (PARTITION BY upload_id) AS is_header,
        regexp_replace(if(is_header, regexp_replace(line, '^\x{FEFF}', ''), line), '\r$', '') AS body
    FROM upload_lines
), pieces AS (
    SELECT *, regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^",]*)', 1) AS parts FROM lines
)
SELECT upload_id, line_no, is_header, body != '' AS is_filled,
    CASE WHEN body != '' AND array_to_string(parts, ',') = body
        THEN list_transform(parts, lambda part: if(part LIKE '"%', replace(part[2:-2], '""', '"'), part)) END AS fields
FROM pieces
