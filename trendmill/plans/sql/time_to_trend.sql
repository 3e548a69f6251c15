-- uses: first_observations
SELECT category_id, category, count(*) AS videos, count(*) FILTER (delay = 0) AS same_day_videos,
       avg(delay) AS mean_days, quantile_cont(delay::DOUBLE, 0.5) AS median_days,
       quantile_cont(delay::DOUBLE, 0.9) AS p90_days, max(delay) AS max_days
FROM first_observations LEFT JOIN category_titles USING (category_id)
WHERE delay >= 0 GROUP BY category_id, category
