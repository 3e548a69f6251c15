-- uses: daily_observations, first_observations
WITH members AS (
    SELECT video_id, trending_date AS first_date, strftime(trending_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_videos
    FROM first_observations
)
SELECT cohort_month, (trending_date - first_date)::INTEGER AS day_offset,
       count(*) AS videos_listed, cohort_videos, count(*) / cohort_videos AS listed_share
FROM daily_observations JOIN members USING (video_id)
GROUP BY cohort_month, day_offset, cohort_videos
