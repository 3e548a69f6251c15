-- uses: daily_observations
SELECT *, count(*) OVER (PARTITION BY video_id) AS days_listed FROM daily_observations
QUALIFY trending_date = max(trending_date) OVER (PARTITION BY video_id)
