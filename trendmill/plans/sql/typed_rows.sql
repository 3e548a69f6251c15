-- uses: raw_rows
SELECT update_id, delivered_at, raw, video_id, category_id,
       CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
            THEN try_strptime('20' || trending_date, '%Y.%d.%m')::DATE END AS trending_date,
       title, channel_title,
       CASE WHEN regexp_full_match(publish_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z')
             AND publish_time NOT LIKE '0000%'
            THEN try_strptime(publish_time, '%Y-%m-%dT%H:%M:%S.%gZ') END AS publish_time,
       tags,
       CASE WHEN regexp_full_match(views, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN try_cast(regexp_extract(views, '[+-]?[0-9]+') AS INTEGER) END AS views,
       CASE WHEN regexp_full_match(likes, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN try_cast(regexp_extract(likes, '[+-]?[0-9]+') AS INTEGER) END AS likes,
       CASE WHEN regexp_full_match(dislikes, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN try_cast(regexp_extract(dislikes, '[+-]?[0-9]+') AS INTEGER) END AS dislikes,
       CASE WHEN regexp_full_match(comment_count, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN try_cast(regexp_extract(comment_count, '[+-]?[0-9]+') AS INTEGER) END
            AS comment_count,
       CASE WHEN regexp_full_match(lower(comments_disabled),
                                   '[[:space:]]*(true|t|yes|y|1)[[:space:]]*')
            THEN true
            WHEN regexp_full_match(lower(comments_disabled),
                                   '[[:space:]]*(false|f|no|n|0)[[:space:]]*')
            THEN false END AS comments_disabled,
       CASE WHEN regexp_full_match(lower(ratings_disabled),
                                   '[[:space:]]*(true|t|yes|y|1)[[:space:]]*')
            THEN true
            WHEN regexp_full_match(lower(ratings_disabled),
                                   '[[:space:]]*(false|f|no|n|0)[[:space:]]*')
            THEN false END AS ratings_disabled
FROM raw_rows AS raw
