-- uses: readings
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
               date_trunc('month', min(trending_date)), max(trending_date), INTERVAL 1 MONTH
           ))) AS as_of
    FROM readings
), snapshots AS (
    SELECT as_of, channel_title, views FROM month_ends JOIN readings ON trending_date <= as_of
    QUALIFY trending_date = max(trending_date) OVER (PARTITION BY as_of, video_id)
), totals AS (
    SELECT as_of, channel_title, count(*) AS total_videos, sum(views)::BIGINT AS total_views
    FROM snapshots GROUP BY ALL
)
SELECT as_of, row_number() OVER list::INTEGER AS place, channel_title, total_videos, total_views
FROM totals
WINDOW list AS (PARTITION BY as_of ORDER BY total_views DESC NULLS LAST, channel_title NULLS FIRST)
QUALIFY place <= 3
