-- uses: latest_monthly
WITH shares AS (
    SELECT year, month, category_id, category, count(*) AS total_videos,
           sum(views)::BIGINT AS total_views,
           total_views / nullif(sum(total_views) OVER (PARTITION BY year, month), 0) AS view_share
    FROM latest_monthly GROUP BY year, month, category_id, category
)
SELECT shares.*, earlier.view_share AS previous_share
FROM shares
LEFT JOIN shares AS earlier
    ON earlier.category_id IS NOT DISTINCT FROM shares.category_id
    AND earlier.year * 12 + earlier.month + 1 = shares.year * 12 + shares.month
