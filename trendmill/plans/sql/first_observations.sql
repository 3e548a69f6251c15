-- uses: daily_observations
SELECT *, (trending_date - publish_time::DATE)::INTEGER AS delay FROM daily_observations
QUALIFY trending_date = min(trending_date) OVER (PARTITION BY video_id)
