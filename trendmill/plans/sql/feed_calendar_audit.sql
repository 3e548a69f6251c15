-- uses: readings
WITH calendar AS (
    SELECT unnest(generate_series(min(trending_date), max(trending_date), INTERVAL 1 DAY))::DATE
               AS trending_date
    FROM readings
), video_days AS (
    SELECT trending_date, count(*) AS n, count(DISTINCT readings) AS versions
    FROM readings GROUP BY trending_date, video_id
)
SELECT trending_date, coalesce(sum(n), 0)::BIGINT AS feed_rows, count(n) AS videos,
       coalesce(sum(n - versions), 0)::BIGINT AS repeated_rows,
       count(*) FILTER (versions > 1) AS conflicting_videos
FROM calendar LEFT JOIN video_days USING (trending_date) GROUP BY trending_date
