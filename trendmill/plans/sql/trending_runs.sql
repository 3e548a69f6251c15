-- uses: daily_observations
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY trending_date) AS day_no FROM daily_observations
), starts AS (
    SELECT *, day_no - lag(day_no) OVER (PARTITION BY video_id ORDER BY day_no) AS step
    FROM numbered
), runs AS (
    SELECT *, count(*) FILTER (step IS DISTINCT FROM 1)
                  OVER (PARTITION BY video_id ORDER BY day_no)::INTEGER AS run_no
    FROM starts
)
SELECT video_id, run_no, min(trending_date) AS start_date, max(trending_date) AS end_date,
       count(*)::INTEGER AS days_listed, first(views ORDER BY trending_date) AS start_views,
       last(views ORDER BY trending_date) AS end_views,
       (start_date - lag(end_date) OVER (PARTITION BY video_id ORDER BY run_no))::INTEGER
           AS days_since_previous
FROM runs GROUP BY video_id, run_no
