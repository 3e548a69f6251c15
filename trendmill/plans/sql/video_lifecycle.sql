-- uses: first_observations, last_observations
WITH peaks AS (
    SELECT * FROM daily_observations WHERE views IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY views DESC, trending_date) = 1
)
SELECT video_id, l.channel_title, l.category_id, f.trending_date AS first_date,
       l.trending_date AS last_date, l.days_listed::INTEGER AS days_listed, f.views AS first_views,
       l.views AS last_views, peaks.views AS peak_views, peaks.trending_date AS peak_date,
       f.delay AS days_to_trend
FROM first_observations AS f
JOIN last_observations AS l USING (video_id)
LEFT JOIN peaks USING (video_id)
