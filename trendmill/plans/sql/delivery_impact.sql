-- uses: typed_rows, readings
WITH judged AS (
    SELECT make_timestamp(epoch_us(delivered_at))::DATE AS delivery_date, video_id, trending_date,
           (SELECT max(trending_date) FROM readings
            WHERE readings.video_id IS NOT DISTINCT FROM typed_rows.video_id) AS latest_date
    FROM typed_rows WHERE update_id IS NOT NULL
)
SELECT delivery_date,
       CASE WHEN trending_date IS NULL THEN 'undated'
            WHEN latest_date IS NULL THEN 'new_video'
            WHEN trending_date > latest_date THEN 'later_day'
            WHEN trending_date = latest_date THEN 'same_day'
            ELSE 'earlier_day' END AS effect,
       count(*) AS updates, count(DISTINCT video_id) AS videos,
       min(trending_date) AS first_date, max(trending_date) AS last_date
FROM judged GROUP BY delivery_date, effect
