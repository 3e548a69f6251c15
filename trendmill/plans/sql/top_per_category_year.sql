-- uses: latest_yearly
WITH bids AS (
    SELECT 'views' AS section, views AS metric, * FROM latest_yearly
    UNION ALL
    SELECT 'comment_count', comment_count, * FROM latest_yearly WHERE NOT comments_disabled
    UNION ALL
    SELECT 'likes', likes, * FROM latest_yearly WHERE NOT ratings_disabled
    UNION ALL
    SELECT 'user_interaction', views::BIGINT + likes + dislikes + comment_count, *
    FROM latest_yearly
)
SELECT section, category_id, category, year, rank() OVER list::INTEGER AS place, video_id, title,
       channel_title, trending_date, metric
FROM bids
WINDOW list AS (PARTITION BY section, category_id, year ORDER BY metric DESC NULLS LAST)
QUALIFY place <= 3
