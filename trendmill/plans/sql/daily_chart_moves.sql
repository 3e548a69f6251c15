-- uses: daily_observations
WITH charts AS (
    SELECT trending_date, video_id, views, dense_rank() OVER (ORDER BY trending_date) AS day_no,
           rank() OVER (PARTITION BY trending_date ORDER BY views DESC NULLS LAST)::INTEGER
               AS place,
           trending_date = min(trending_date) OVER (PARTITION BY video_id) AS is_first
    FROM daily_observations
)
SELECT today.trending_date, today.video_id, today.views, today.place,
       earlier.place AS previous_place, earlier.place - today.place AS places_gained,
       CASE WHEN today.is_first THEN 'new' WHEN earlier.place IS NULL THEN 'returned'
            ELSE 'stayed' END AS status
FROM charts AS today
LEFT JOIN charts AS earlier
    ON earlier.video_id = today.video_id AND earlier.day_no = today.day_no - 1
