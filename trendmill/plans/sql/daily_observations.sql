-- uses: readings
SELECT *, count(*) OVER (PARTITION BY video_id, trending_date) AS readings
FROM readings WHERE video_id NOT IN ('', '#NAME?') AND trending_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY video_id, trending_date
    ORDER BY views DESC NULLS LAST, likes DESC NULLS LAST, dislikes DESC NULLS LAST,
             comment_count DESC NULLS LAST, title DESC NULLS LAST, channel_title DESC NULLS LAST,
             category_id DESC NULLS LAST, publish_time DESC NULLS LAST, tags DESC NULLS LAST,
             comments_disabled DESC NULLS LAST, ratings_disabled DESC NULLS LAST
)
