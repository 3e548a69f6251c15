-- uses: distinct_topic_records
SELECT topic, partition_no, record_offset, sent_at,
       members ->> 'video_id' AS video_id,
       members ->> 'trending_date' AS trending_date,
       members ->> 'title' AS title,
       members ->> 'channel_title' AS channel_title,
       members ->> 'category_id' AS category_id,
       members ->> 'publish_time' AS publish_time,
       members ->> 'tags' AS tags,
       members ->> 'views' AS views,
       members ->> 'likes' AS likes,
       members ->> 'dislikes' AS dislikes,
       members ->> 'comment_count' AS comment_count,
       members ->> 'comments_disabled' AS comments_disabled,
       members ->> 'ratings_disabled' AS ratings_disabled,
       members ->> 'category' AS category
FROM distinct_topic_records WHERE topic IN ('videos', 'category_title') AND members IS NOT NULL
