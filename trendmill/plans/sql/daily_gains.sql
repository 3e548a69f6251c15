-- uses: daily_observations
SELECT video_id, trending_date, lag(trending_date) OVER timeline AS previous_date,
       views::BIGINT - lag(views) OVER timeline AS view_gain,
       likes::BIGINT - lag(likes) OVER timeline AS like_gain,
       dislikes::BIGINT - lag(dislikes) OVER timeline AS dislike_gain,
       comment_count::BIGINT - lag(comment_count) OVER timeline AS comment_gain,
       view_gain / (trending_date - previous_date) AS views_per_day
FROM daily_observations WINDOW timeline AS (PARTITION BY video_id ORDER BY trending_date)
