-- uses: last_observations
SELECT video_id, category_id, views, rank() OVER (peers ORDER BY views DESC) AS place,
       (rank() OVER (peers ORDER BY views) - 1) / count(*) OVER peers AS share_below,
       views / nullif(median(views::DOUBLE) OVER peers, 0) AS times_median
FROM last_observations WHERE views IS NOT NULL
WINDOW peers AS (PARTITION BY category_id)
