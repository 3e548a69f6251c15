-- uses: readings
WITH qualifying AS (
    SELECT video_id, 'comments' AS criterion, trending_date AS first_date,
           comment_count::FLOAT::DOUBLE / nullif(views, 0) AS ratio
    FROM readings WHERE NOT comments_disabled AND ratio >= 0.005
    UNION ALL
    SELECT video_id, 'likes', trending_date, likes::FLOAT::DOUBLE / nullif(views, 0) AS ratio
    FROM readings WHERE NOT ratings_disabled AND ratio >= 0.04
)
SELECT * FROM qualifying WHERE video_id NOT IN ('', '#NAME?') AND first_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id, criterion ORDER BY first_date, ratio DESC) = 1
