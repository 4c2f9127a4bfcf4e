-- uses: preprocessing, feature_maps(messages)
WITH slots AS (
    SELECT feature, level, (24 + row_number() OVER (ORDER BY feature_no, level))::INT AS slot
    FROM (SELECT feature_no, feature, unnest(levels) AS level FROM preprocessing)
), facts AS (
    SELECT message_id, feature_no, feature, coalesce(label, fill_text) AS level,
        (coalesce(TRY_CAST(label AS DOUBLE), fill_number) - center) / scale AS scaled
    FROM (
        SELECT original.message_id, unnest(map_keys(features)) AS feature, unnest(map_values(features)) AS label
        FROM feature_maps_messages
    ) JOIN preprocessing USING (feature)
)
SELECT message_id, list(scaled ORDER BY feature_no) FILTER (scaled IS NOT NULL) AS numeric_block,
    list_sort(list_distinct(list(slot))) AS hot_slots, (SELECT 25 + count(*)::INT FROM slots) AS vector_size
FROM facts LEFT JOIN slots USING (feature, level) GROUP BY message_id
