-- uses: top_per_category_month, typed_rows
WITH videos AS (
    SELECT *, year(trending_date)::INTEGER AS year, month(trending_date)::INTEGER AS month
    FROM typed_rows
    QUALIFY trending_date = max(trending_date) OVER (PARTITION BY video_id, year, month)
), bids AS (
    SELECT 'views' AS section, views AS metric, * FROM videos
    UNION ALL SELECT 'likes', likes, * FROM videos WHERE NOT ratings_disabled
    UNION ALL SELECT 'dislikes', dislikes, * FROM videos WHERE NOT ratings_disabled
), places AS (
    SELECT section, category_id, year, month, video_id, place AS old, NULL AS new
    FROM top_per_category_month
    UNION ALL
    SELECT section, category_id, year, month, video_id, NULL, rank() OVER list::INTEGER AS new
    FROM bids
    WINDOW list AS (PARTITION BY section, category_id, year, month ORDER BY metric DESC NULLS LAST)
    QUALIFY new <= 3
)
SELECT section, category_id, year, month, video_id, min(old) AS old_place, min(new) AS new_place
FROM places GROUP BY ALL HAVING old_place IS DISTINCT FROM new_place
