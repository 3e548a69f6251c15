-- uses: measured_videos
SELECT 'comments' AS criterion, video_id, trending_date, channel_title, views,
       comment_view_ratio AS ratio
FROM measured_videos WHERE NOT comments_disabled AND comment_view_ratio >= 0.005
UNION ALL
SELECT 'likes', video_id, trending_date, channel_title, views, like_view_ratio
FROM measured_videos WHERE NOT ratings_disabled AND like_view_ratio >= 0.04
