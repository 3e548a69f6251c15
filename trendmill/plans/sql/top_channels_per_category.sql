-- uses: latest_yearly
WITH totals AS (
    SELECT category_id, category, year, channel_title, count(*) AS total_videos,
           sum(views)::BIGINT AS total_views
    FROM latest_yearly WHERE views IS NOT NULL GROUP BY ALL
)
SELECT category_id, category, year, channel_title,
       rank() OVER (list ORDER BY total_views DESC)::INTEGER AS place, total_videos, total_views,
       total_views / nullif(sum(total_views) OVER list, 0) AS view_share
FROM totals
WINDOW list AS (PARTITION BY category_id, year)
QUALIFY place <= 3
