-- uses: daily_observations
-- The tags of each video's last observation in every month.
WITH month_ends AS (
    SELECT *, trending_date = max(trending_date) OVER (PARTITION BY video_id) AS is_last
    FROM daily_observations
    QUALIFY trending_date = max(trending_date) OVER (PARTITION BY video_id, last_day(trending_date))
), pieces AS (
    SELECT *, unnest(list_distinct([
               lower(trim(replace(piece, '"', ''), ' ')) FOR piece IN string_split(tags, '|')
           ])) AS tag
    FROM month_ends WHERE tags <> '[none]'
)
SELECT * FROM pieces WHERE tag <> ''
