SELECT DISTINCT * FROM application_feed
