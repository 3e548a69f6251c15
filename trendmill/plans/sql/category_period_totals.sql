-- uses: latest_overall, latest_yearly, latest_monthly
WITH snapshots AS (
    SELECT 'overall' AS grain, 'all' AS period, * FROM latest_overall
    UNION ALL BY NAME
    SELECT 'year' AS grain, strftime(trending_date, '%Y') AS period, * FROM latest_yearly
    UNION ALL BY NAME
    SELECT 'month' AS grain, strftime(trending_date, '%Y-%m') AS period, * FROM latest_monthly
)
SELECT grain, period, grouping(category_id) = 1 AS all_categories, category_id,
       count(*) AS total_videos, sum(views)::BIGINT AS total_views,
       sum(likes)::BIGINT AS total_likes, sum(dislikes)::BIGINT AS total_dislikes,
       sum(comment_count)::BIGINT AS total_comment_count,
       CASE WHEN total_likes + total_dislikes > 0
            THEN (total_likes - total_dislikes)::FLOAT::DOUBLE / (total_likes + total_dislikes)
            ELSE 0 END AS like_dislike_ratio
FROM snapshots GROUP BY grain, period, ROLLUP (category_id)
