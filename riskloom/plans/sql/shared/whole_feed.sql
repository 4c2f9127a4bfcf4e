SELECT *, 0 AS batch FROM application_feed
