-- uses: daily_observations
WITH compared AS (
    SELECT *, (title, channel_title, category_id, comments_disabled, ratings_disabled) AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY video_id ORDER BY trending_date)
               AS changed
    FROM daily_observations
), numbered AS (
    SELECT *, count(*) FILTER (changed)
                  OVER (PARTITION BY video_id ORDER BY trending_date)::INTEGER AS version_no
    FROM compared
)
SELECT video_id, version_no, min(trending_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY video_id ORDER BY version_no) AS valid_to,
       title, channel_title, category_id, comments_disabled, ratings_disabled,
       count(*)::INTEGER AS days_listed
FROM numbered
GROUP BY video_id, version_no, title, channel_title, category_id, comments_disabled,
         ratings_disabled
