-- Valid scores with the audit columns of their client's first row.
-- uses: valid, history
SELECT model_key, pd, y, decision, gender, country, state, city, city_latitude, city_longitude,
    {'state': coalesce(state, '<Missing>'), 'model_key': model_key} AS grp
FROM valid LEFT JOIN (SELECT DISTINCT ON (client_id) * FROM history ORDER BY row_id) USING (client_id)
