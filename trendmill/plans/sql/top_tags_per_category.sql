-- uses: monthly_video_tags
WITH uses AS (
    SELECT category_id, year(trending_date)::INTEGER AS year,
           month(trending_date)::INTEGER AS month,
           tag, count(*) AS videos
    FROM monthly_video_tags GROUP BY ALL
), leaders AS (
    SELECT category_id, year, month, row_number() OVER list::INTEGER AS place, tag, videos FROM uses
    WINDOW list AS (PARTITION BY category_id, year, month ORDER BY videos DESC, tag)
    QUALIFY place <= 3
)
SELECT leaders.*, coalesce(earlier.videos, 0) AS previous_videos
FROM leaders
LEFT JOIN uses AS earlier
    ON earlier.category_id IS NOT DISTINCT FROM leaders.category_id AND earlier.tag = leaders.tag
    AND earlier.year * 12 + earlier.month + 1 = leaders.year * 12 + leaders.month
