-- Each event of the feed once.
SELECT DISTINCT * FROM statement_feed
