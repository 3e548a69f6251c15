-- uses: land_topic_records
-- Takes the place of raw_rows to type the feed that was landed from the topics.
SELECT *, NULL AS update_id, NULL AS delivered_at FROM land_topic_records WHERE topic = 'videos'
