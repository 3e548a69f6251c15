-- uses: readings
SELECT window_start, window_start + 6 AS window_end, category_id, count(*) AS readings,
       count(DISTINCT video_id) AS videos, max(views) AS peak_views
FROM (SELECT *, trending_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM readings)
WHERE trending_date IS NOT NULL GROUP BY window_start, category_id
