-- uses: rollup_channel, merge_latest_snapshot
WITH fresh AS (
    SELECT channel_title, count(*) AS total_videos, sum(views)::BIGINT AS total_views,
           sum(likes)::BIGINT AS total_likes, sum(dislikes)::BIGINT AS total_dislikes,
           sum(comment_count)::BIGINT AS total_comment_count,
           CASE WHEN total_likes + total_dislikes > 0
                THEN (total_likes - total_dislikes)::FLOAT::DOUBLE / (total_likes + total_dislikes)
                ELSE 0 END AS like_dislike_ratio
    FROM merge_latest_snapshot GROUP BY channel_title
)
SELECT fresh.*, CASE WHEN stale.total_videos IS NULL THEN 'new'
                     WHEN fresh IS DISTINCT FROM stale THEN 'changed' ELSE 'same' END AS outcome
FROM fresh
LEFT JOIN rollup_channel AS stale ON fresh.channel_title IS NOT DISTINCT FROM stale.channel_title
UNION ALL
SELECT channel_title, 0, NULL, NULL, NULL, NULL, 0, 'removed'
FROM (SELECT channel_title FROM rollup_channel EXCEPT SELECT channel_title FROM fresh)
