-- uses: latest_monthly
WITH rated AS (
    SELECT *,
           CASE WHEN likes::BIGINT + dislikes > 0
                THEN (likes::BIGINT - dislikes)::FLOAT::DOUBLE / (likes::BIGINT + dislikes)
                ELSE 0 END AS like_dislike_ratio
    FROM latest_monthly WHERE NOT ratings_disabled
), bids AS (
    SELECT 'likes_ratio' AS section, like_dislike_ratio AS score, likes AS votes, * FROM rated
    UNION ALL SELECT 'dislikes_ratio', -like_dislike_ratio, dislikes, * FROM rated
)
SELECT section, year, month, rank() OVER list::INTEGER AS place, video_id, title, channel_title,
       trending_date, likes, dislikes, like_dislike_ratio
FROM bids
WINDOW list AS (PARTITION BY section, year, month ORDER BY score DESC, votes DESC NULLS LAST)
QUALIFY place <= 3
