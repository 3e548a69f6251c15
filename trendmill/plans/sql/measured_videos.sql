-- uses: latest_overall
SELECT *, views::BIGINT + likes + dislikes + comment_count AS user_interaction,
       CASE WHEN likes::BIGINT + dislikes > 0
            THEN (likes::BIGINT - dislikes)::FLOAT::DOUBLE / (likes::BIGINT + dislikes)
            ELSE 0 END AS like_dislike_ratio,
       comment_count::FLOAT::DOUBLE / nullif(views, 0) AS comment_view_ratio,
       likes::FLOAT::DOUBLE / nullif(views, 0) AS like_view_ratio,
       views / nullif(trending_date - publish_time::DATE, 0) AS avg_daily_views
FROM latest_overall
