-- uses: daily_observations
WITH RECURSIVE named AS (
    SELECT DISTINCT video_id, channel_title FROM daily_observations WHERE channel_title <> ''
), links AS (
    SELECT DISTINCT a.channel_title AS a, b.channel_title AS b
    FROM named AS a JOIN named AS b USING (video_id)
), reachable AS (
    SELECT a, b FROM links
    UNION
    SELECT reachable.a, links.b FROM reachable JOIN links ON reachable.b = links.a
), families AS (
    SELECT a AS channel_title, min(b) AS family_title, count(*) AS family_titles
    FROM reachable GROUP BY a
), last_rows AS (
    SELECT family_title, views FROM daily_observations JOIN families USING (channel_title)
    QUALIFY trending_date = max(trending_date) OVER (PARTITION BY video_id)
)
SELECT families.*, count(*) AS family_videos, sum(views)::BIGINT AS family_views
FROM families JOIN last_rows USING (family_title) GROUP BY ALL
