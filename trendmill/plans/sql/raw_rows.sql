-- The feed and its late deliveries. Rows of the feed have no update_id.
SELECT * FROM trending_feed UNION ALL BY NAME SELECT * FROM feed_updates
