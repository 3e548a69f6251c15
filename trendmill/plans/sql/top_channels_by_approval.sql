-- uses: latest_overall
WITH channels AS (
    SELECT channel_title, count(*) AS total_videos, sum(likes)::BIGINT AS total_likes,
           sum(dislikes)::BIGINT AS total_dislikes, (total_likes + total_dislikes)::DOUBLE AS votes
    FROM latest_overall WHERE NOT ratings_disabled AND likes >= 0 AND dislikes >= 0
    GROUP BY channel_title HAVING votes > 0
), sides AS (
    SELECT 'most_liked' AS section, total_likes / votes AS p, * FROM channels
    UNION ALL SELECT 'most_disliked', total_dislikes / votes, * FROM channels
), bounds AS (
    SELECT *, 1.96::DOUBLE AS z,
           CASE WHEN p = 0 THEN 0 ELSE
               (p + z * z / (2 * votes) - z * sqrt((p * (1 - p) + z * z / (4 * votes)) / votes))
               / (1 + z * z / votes)
           END AS assured_share
    FROM sides
)
SELECT section, row_number() OVER list::INTEGER AS place, channel_title, total_videos, total_likes,
       total_dislikes, assured_share
FROM bounds
WINDOW list AS (PARTITION BY section ORDER BY assured_share DESC, channel_title NULLS FIRST)
QUALIFY place <= 3
