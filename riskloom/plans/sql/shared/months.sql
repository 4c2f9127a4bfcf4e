SELECT DISTINCT *, date_trunc('month', submitted_at)::DATE AS batch FROM application_feed
