-- uses: last_observations
SELECT isodow(publish_time)::INTEGER AS weekday, hour(publish_time)::INTEGER AS publish_hour,
       count(*) AS videos, avg(views) AS mean_views, median(views::DOUBLE) AS median_views,
       avg(days_listed) AS mean_days_listed
FROM last_observations WHERE publish_time IS NOT NULL GROUP BY ALL
