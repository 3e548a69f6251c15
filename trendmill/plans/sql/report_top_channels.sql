-- uses: rollup_channel
WITH bids AS (
    SELECT 'total_views' AS section, total_views AS score, * FROM rollup_channel
    UNION ALL SELECT 'likes_ratio', like_dislike_ratio, * FROM rollup_channel
    UNION ALL SELECT 'dislikes_ratio', -like_dislike_ratio, * FROM rollup_channel
    UNION ALL SELECT 'total_comment_count', total_comment_count, * FROM rollup_channel
)
SELECT section, row_number() OVER list::INTEGER AS place, * EXCLUDE (section, score)
FROM bids
WINDOW list AS (PARTITION BY section ORDER BY score DESC NULLS LAST, channel_title NULLS FIRST)
QUALIFY place <= 3
