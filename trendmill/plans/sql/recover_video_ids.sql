-- uses: readings
WITH known AS (
    SELECT channel_title, publish_time, list(DISTINCT video_id) AS ids
    FROM readings WHERE video_id NOT IN ('', '#NAME?') GROUP BY ALL
), damaged AS (
    SELECT readings.*, ids,
           CASE WHEN coalesce(channel_title, '') = '' OR publish_time IS NULL THEN 'unknown'
                WHEN ids IS NULL THEN 'surrogate'
                WHEN len(ids) = 1 THEN 'matched'
                ELSE 'ambiguous' END AS basis
    FROM readings LEFT JOIN known USING (channel_title, publish_time)
    WHERE coalesce(video_id, '') IN ('', '#NAME?')
)
SELECT * EXCLUDE (ids, basis),
       CASE basis WHEN 'matched' THEN ids[1]
                  WHEN 'surrogate'
                  THEN 'lost-' || md5(epoch_us(publish_time) || '|' || channel_title)
       END AS recovered_id,
       basis
FROM damaged
