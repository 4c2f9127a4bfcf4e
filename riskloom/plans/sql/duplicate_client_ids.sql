-- uses: records
SELECT coalesce(client_id, '<Missing>') AS client_id, sum(copies)::BIGINT AS row_count,
    row_count / (SELECT count(*) FROM history) AS row_share, min(first_row_id) AS first_row_id,
    count(*) AS distinct_records
FROM records GROUP BY 1 HAVING row_count > 1
