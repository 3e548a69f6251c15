-- uses: measured_videos
SELECT category_id, category,
       rank() OVER (PARTITION BY category_id ORDER BY user_interaction DESC)::INTEGER AS place,
       video_id, trending_date, user_interaction
FROM measured_videos WHERE user_interaction IS NOT NULL
QUALIFY place <= 3
