-- uses: latest_yearly
WITH videos AS (
    SELECT *, month(trending_date)::INTEGER AS month FROM latest_yearly
), bids AS (
    SELECT 'views' AS section, views AS metric, * FROM videos
    UNION ALL SELECT 'likes', likes, * FROM videos WHERE NOT ratings_disabled
    UNION ALL SELECT 'dislikes', dislikes, * FROM videos WHERE NOT ratings_disabled
)
SELECT section, rank() OVER list::INTEGER AS place, * EXCLUDE (section, metric)
FROM bids
WINDOW list AS (PARTITION BY section, category_id ORDER BY metric DESC NULLS LAST)
QUALIFY place <= 3
