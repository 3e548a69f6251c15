-- uses: daily_observations
WITH gains AS (
    SELECT channel_title, trending_date, video_id,
           views::BIGINT - lag(views) OVER (PARTITION BY video_id ORDER BY trending_date) AS gain
    FROM daily_observations
)
SELECT DISTINCT channel_title, trending_date, count(*) OVER same_day AS videos,
       coalesce(sum(gain) OVER same_day, 0)::BIGINT AS view_gain,
       coalesce(sum(gain) OVER four_weeks, 0)::BIGINT AS view_gain_28d,
       count(DISTINCT video_id) OVER four_weeks AS videos_28d
FROM gains WHERE channel_title IS NOT NULL
WINDOW same_day AS (PARTITION BY channel_title, trending_date),
       four_weeks AS (PARTITION BY channel_title ORDER BY trending_date
                      RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)
