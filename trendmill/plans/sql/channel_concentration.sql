-- uses: latest_yearly
WITH channels AS (
    SELECT category_id, category, year, sum(views) AS views
    FROM latest_yearly WHERE views > 0 GROUP BY category_id, category, year, channel_title
), shares AS (
    SELECT *, views / sum(views) OVER market AS share,
           row_number() OVER (market ORDER BY views) AS nth
    FROM channels WINDOW market AS (PARTITION BY category_id, year)
)
SELECT category_id, category, year, count(*) AS channels, sum(views)::BIGINT AS total_views,
       max(share) AS leader_share, 1 / sum(share * share) AS effective_channels,
       (2 * sum(nth * share) - 1) / count(*) - 1 AS gini
FROM shares GROUP BY category_id, category, year
