-- uses: latest_monthly
WITH bids AS (
    SELECT 'views' AS section, views AS metric, * FROM latest_monthly
    UNION ALL SELECT 'likes', likes, * FROM latest_monthly WHERE NOT ratings_disabled
    UNION ALL SELECT 'dislikes', dislikes, * FROM latest_monthly WHERE NOT ratings_disabled
)
SELECT section, category_id, category, year, month, rank() OVER list::INTEGER AS place, video_id,
       title, channel_title, trending_date, metric::BIGINT AS metric
FROM bids
WINDOW list AS (PARTITION BY section, category_id, year, month ORDER BY metric DESC NULLS LAST)
QUALIFY place <= 3
