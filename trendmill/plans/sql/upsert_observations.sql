-- uses: daily_observations, typed_rows
WITH versions AS (
    SELECT * EXCLUDE (readings) FROM daily_observations
    UNION ALL BY NAME
    SELECT * EXCLUDE (raw) FROM typed_rows
    WHERE update_id IS NOT NULL AND video_id NOT IN ('', '#NAME?') AND trending_date IS NOT NULL
)
SELECT * EXCLUDE (delivered_at),
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN bool_or(update_id IS NULL) OVER (PARTITION BY video_id, trending_date)
            THEN 'updated' ELSE 'inserted' END AS outcome
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY video_id, trending_date ORDER BY delivered_at DESC NULLS LAST, update_id DESC
)
