-- uses: video_tags
SELECT tag, count(*) AS videos, count(DISTINCT channel_title) AS channels,
       sum(views)::BIGINT AS total_views, sum(likes)::BIGINT AS total_likes,
       sum(dislikes)::BIGINT AS total_dislikes, sum(comment_count)::BIGINT AS total_comment_count
FROM video_tags GROUP BY tag
