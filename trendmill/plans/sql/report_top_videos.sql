-- uses: measured_videos
WITH bids AS (
    SELECT 'avg_daily_views' AS section, *, avg_daily_views AS metric FROM measured_videos
    UNION ALL
    SELECT 'comment_view_ratio', *, comment_view_ratio FROM measured_videos
    WHERE NOT comments_disabled AND comment_view_ratio >= 0.005
    UNION ALL
    SELECT 'like_view_ratio', *, like_view_ratio FROM measured_videos
    WHERE NOT ratings_disabled AND like_view_ratio >= 0.04
)
SELECT section, row_number() OVER list::INTEGER AS place,
       * EXCLUDE (section, user_interaction, like_dislike_ratio, comment_view_ratio,
                  like_view_ratio, avg_daily_views)
FROM bids
WINDOW list AS (PARTITION BY section ORDER BY metric DESC NULLS LAST, video_id NULLS FIRST)
QUALIFY place <= 3
