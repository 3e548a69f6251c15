-- uses: latest_yearly
WITH videos AS (
    SELECT *, views::BIGINT + likes + dislikes + comment_count AS user_interaction
    FROM latest_yearly
), bids AS (
    SELECT 'views' AS section, views AS metric, * FROM videos
    UNION ALL SELECT 'comment_count', comment_count, * FROM videos WHERE NOT comments_disabled
    UNION ALL SELECT 'likes', likes, * FROM videos WHERE NOT ratings_disabled
    UNION ALL SELECT 'user_interaction', user_interaction, * FROM videos
)
SELECT section, rank() OVER list::INTEGER AS place, * EXCLUDE (section, metric)
FROM bids
WINDOW list AS (PARTITION BY section, category_id ORDER BY metric DESC NULLS LAST)
QUALIFY place <= 3
