-- uses: typed_rows
SELECT * EXCLUDE (update_id, delivered_at, raw) FROM typed_rows
QUALIFY trending_date = max(trending_date) OVER (PARTITION BY video_id)
