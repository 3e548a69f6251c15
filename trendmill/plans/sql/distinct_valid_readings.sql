-- uses: checked_readings
SELECT DISTINCT video_id, category_id, category, trending_date, title, channel_title, publish_time,
       tags, views, likes, dislikes, comment_count, comments_disabled, ratings_disabled
FROM checked_readings WHERE reasons = ''
