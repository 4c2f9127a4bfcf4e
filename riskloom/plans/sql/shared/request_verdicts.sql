-- uses: data_columns
WITH bodies AS (
    SELECT request_id, route, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body::JSON, NULL) END
        AS doc,
        CASE WHEN json_type(doc, '$.applicants') = 'ARRAY' THEN json_extract(doc, '$.applicants[*]') END AS entries,
        len(entries) BETWEEN 1 AND 1000 AND list_has_all(
            ['applicants', if(route = 'monitoring_analyze', 'labels', NULL)], json_keys(doc)) AS envelope_ok,
        coalesce(json_type(doc, '$.labels'), 'NULL') = 'NULL' OR (json_type(doc, '$.labels') = 'ARRAY'
            AND json_array_length(doc, '$.labels') = len(entries)
            AND list_has_all(['BIGINT', 'UBIGINT'], json_type(doc, '$.labels[*]'))) AS labels_ok
    FROM api_requests
), members AS (
    SELECT request_id, place, column_name, is_text, coalesce(json_type(entry, '$.' || column_name), 'NULL') AS kind,
        entry ->> ('$.' || column_name) AS content,
        list_has_all((SELECT list(column_name) FROM data_columns WHERE is_primary), json_keys(entry)) AS only_primary
    FROM (SELECT request_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM bodies),
    data_columns
    WHERE is_primary
), faults AS (
    SELECT request_id, count(DISTINCT place) FILTER (NOT coalesce(only_primary AND CASE
        WHEN kind = 'NULL' THEN column_name = 'person_emp_length' WHEN is_text THEN kind = 'VARCHAR'
        WHEN kind = 'VARCHAR' THEN regexp_full_match(content, ' *[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)? *')
        ELSE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') END, false))::INT AS offending
    FROM members GROUP BY request_id
)
SELECT request_id,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN envelope_ok IS NOT TRUE THEN 'bad_envelope'
        WHEN offending > 0 THEN 'bad_applicant' WHEN labels_ok THEN 'accepted' ELSE 'bad_labels' END AS status,
    len(entries)::INT AS applicant_count, CASE WHEN envelope_ok THEN offending END AS bad_applicants, route, doc,
    entries
FROM bodies LEFT JOIN faults USING (request_id)
