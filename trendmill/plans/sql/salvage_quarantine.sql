-- uses: checked_readings
WITH reread AS (
    SELECT video_id,
           CASE WHEN reasons LIKE '%category' AND regexp_full_match(category_id, ' *[0-9]+ *')
                THEN coalesce(nullif(ltrim(trim(category_id), '0'), ''), '0')
                ELSE category_id END AS category_id,
           CASE WHEN regexp_full_match(raw.trending_date, '20\d\d-\d\d-\d\d')
                THEN try_cast(raw.trending_date AS DATE) ELSE trending_date END AS trending_date,
           title, channel_title,
           CASE WHEN regexp_full_match(raw.publish_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(raw.publish_time, '%Y-%m-%d %H:%M:%S')
                ELSE publish_time END AS publish_time,
           tags,
           CASE WHEN regexp_full_match(raw.views, '\d{1,3}(,\d{3}){1,3}')
                THEN try_cast(replace(raw.views, ',', '') AS INTEGER) ELSE views END AS views,
           CASE WHEN regexp_full_match(raw.likes, '\d{1,3}(,\d{3}){1,3}')
                THEN try_cast(replace(raw.likes, ',', '') AS INTEGER) ELSE likes END AS likes,
           CASE WHEN regexp_full_match(raw.dislikes, '\d{1,3}(,\d{3}){1,3}')
                THEN try_cast(replace(raw.dislikes, ',', '') AS INTEGER)
                ELSE dislikes END AS dislikes,
           CASE WHEN regexp_full_match(raw.comment_count, '\d{1,3}(,\d{3}){1,3}')
                THEN try_cast(replace(raw.comment_count, ',', '') AS INTEGER)
                ELSE comment_count END AS comment_count,
           comments_disabled, ratings_disabled, reasons AS repaired
    FROM checked_readings WHERE reasons <> ''
)
SELECT video_id, category_id, category, reread.* EXCLUDE (video_id, category_id)
FROM reread JOIN category_titles USING (category_id)
WHERE video_id NOT IN ('', '#NAME?') AND trending_date IS NOT NULL AND publish_time IS NOT NULL
  AND views >= 0 AND likes >= 0 AND dislikes >= 0 AND comment_count >= 0
  AND comments_disabled IS NOT NULL AND ratings_disabled IS NOT NULL
