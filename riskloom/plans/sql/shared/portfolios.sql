-- uses: latest_outcomes
SELECT *, portfolio_id AS batch FROM application_feed LEFT JOIN latest_outcomes USING (application_id)
