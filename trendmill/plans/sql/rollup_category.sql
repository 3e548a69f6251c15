-- uses: latest_overall
SELECT category_id, category, count(*) AS total_videos, sum(views)::BIGINT AS total_views,
       sum(likes)::BIGINT AS total_likes, sum(dislikes)::BIGINT AS total_dislikes,
       sum(comment_count)::BIGINT AS total_comment_count,
       CASE WHEN total_likes + total_dislikes > 0
            THEN (total_likes - total_dislikes)::FLOAT::DOUBLE / (total_likes + total_dislikes)
            ELSE 0 END AS like_dislike_ratio
FROM latest_overall GROUP BY category_id, category
