-- uses: typed_rows
SELECT coalesce(strftime(trending_date, '%Y-%m'), 'unknown') AS trending_month,
       count(*) - count(update_id) AS feed_rows, count(update_id) AS added_rows,
       count(DISTINCT video_id) AS videos, sum(views)::BIGINT AS total_views
FROM typed_rows GROUP BY trending_month
