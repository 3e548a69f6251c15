-- uses: daily_observations
WITH totals AS (
    SELECT video_id, trending_date,
           unnest(['views', 'likes', 'dislikes', 'comment_count']) AS counter,
           unnest([views, likes, dislikes, comment_count]) AS total
    FROM daily_observations
), spikes AS (
    SELECT video_id, trending_date, counter, true AS spike,
           greatest(coalesce(lag(total) OVER timeline, lead(total, 2) OVER timeline),
                    coalesce(lead(total) OVER timeline, lag(total, 2) OVER timeline)) AS nearby
    FROM totals WHERE total > 0
    WINDOW timeline AS (PARTITION BY video_id, counter ORDER BY trending_date)
    QUALIFY total > 10::BIGINT * nearby AND total > 1000
), alone AS (
    SELECT totals.*, CASE WHEN total < 0 THEN 'negative' WHEN spike THEN 'spike' END AS fault
    FROM totals LEFT JOIN spikes USING (video_id, trending_date, counter)
), sound_views AS (
    SELECT video_id, trending_date, total AS views
    FROM alone WHERE counter = 'views' AND fault IS NULL AND total IS NOT NULL
    QUALIFY total >= lag(total, 1, 0) OVER (PARTITION BY video_id ORDER BY trending_date)
), in_row AS (
    SELECT alone.* REPLACE (coalesce(fault, CASE WHEN total > views THEN 'over_views' END) AS fault)
    FROM alone LEFT JOIN sound_views USING (video_id, trending_date)
)
SELECT video_id, trending_date, counter,
       coalesce(fault, CASE WHEN total < lag(CASE WHEN fault IS NULL THEN total END IGNORE NULLS)
                                         OVER timeline THEN 'fall' END) AS finding,
       lag(total) OVER timeline AS previous_total, total, lead(total) OVER timeline AS next_total
FROM in_row WINDOW timeline AS (PARTITION BY video_id, counter ORDER BY trending_date)
QUALIFY finding IS NOT NULL
