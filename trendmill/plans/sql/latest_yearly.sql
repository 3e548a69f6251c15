-- uses: type_feed
SELECT *, year(trending_date)::INTEGER AS year FROM type_feed
QUALIFY trending_date = max(trending_date) OVER (PARTITION BY video_id, year)
