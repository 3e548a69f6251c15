-- uses: measured_videos
SELECT video_id, trending_date, user_interaction, like_dislike_ratio, comment_view_ratio,
       like_view_ratio, avg_daily_views
FROM measured_videos
