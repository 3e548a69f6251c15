-- uses: measured_videos
SELECT channel_title, rank() OVER (channel ORDER BY user_interaction DESC)::INTEGER AS place,
       video_id, title, user_interaction,
       user_interaction / nullif(sum(user_interaction) OVER channel, 0) AS channel_share
FROM measured_videos WHERE user_interaction IS NOT NULL
WINDOW channel AS (PARTITION BY channel_title)
QUALIFY place <= 3
