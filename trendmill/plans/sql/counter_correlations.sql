-- uses: last_observations
WITH counters AS (
    SELECT video_id, category_id, unnest([1, 2, 3, 4]) AS nth,
           unnest(['views', 'likes', 'dislikes', 'comment_count']) AS name,
           unnest([views, likes, dislikes, comment_count])::BIGINT AS value
    FROM last_observations
    WHERE views >= 0 AND likes >= 0 AND dislikes >= 0 AND comment_count >= 0
      AND NOT comments_disabled AND NOT ratings_disabled
)
SELECT a.category_id, a.name AS counter_a, b.name AS counter_b, count(*) AS videos,
       CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1
            THEN corr(ln(1 + a.value), ln(1 + b.value)) END AS correlation
FROM counters AS a JOIN counters AS b ON a.video_id = b.video_id AND a.nth < b.nth
GROUP BY ALL
