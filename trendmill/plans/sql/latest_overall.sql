-- uses: type_feed
SELECT * FROM type_feed
QUALIFY trending_date = max(trending_date) OVER (PARTITION BY video_id)
