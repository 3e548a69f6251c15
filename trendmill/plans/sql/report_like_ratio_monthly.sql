-- uses: latest_yearly
WITH rated AS (
    SELECT *, month(trending_date)::INTEGER AS month,
           CASE WHEN likes::BIGINT + dislikes > 0
                THEN (likes::BIGINT - dislikes)::FLOAT::DOUBLE / (likes::BIGINT + dislikes)
                ELSE 0 END AS like_dislike_ratio
    FROM latest_yearly WHERE NOT ratings_disabled
)
SELECT 'likes_ratio' AS section, rank() OVER liked::INTEGER AS place, * FROM rated
WINDOW liked AS (PARTITION BY year, month ORDER BY like_dislike_ratio DESC, likes DESC NULLS LAST)
QUALIFY place <= 3
UNION ALL
SELECT 'dislikes_ratio', rank() OVER disliked::INTEGER AS place, * FROM rated
WINDOW disliked AS (PARTITION BY year, month ORDER BY like_dislike_ratio, dislikes DESC NULLS LAST)
QUALIFY place <= 3
