SELECT * FROM application_feed
