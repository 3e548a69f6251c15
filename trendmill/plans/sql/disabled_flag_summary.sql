-- uses: latest_overall
SELECT category_id, category, count(*) AS total_videos,
       count(*) FILTER (NOT comments_disabled AND NOT ratings_disabled) AS both_enabled,
       count(*) FILTER (comments_disabled AND NOT ratings_disabled) AS only_comments_disabled,
       count(*) FILTER (NOT comments_disabled AND ratings_disabled) AS only_ratings_disabled,
       count(*) FILTER (comments_disabled AND ratings_disabled) AS both_disabled,
       count(*) FILTER (comments_disabled IS NULL OR ratings_disabled IS NULL) AS flag_unknown,
       coalesce(sum(views) FILTER (comments_disabled IS NOT FALSE), 0)::BIGINT
           AS views_outside_comment_lists,
       coalesce(sum(views) FILTER (ratings_disabled IS NOT FALSE), 0)::BIGINT
           AS views_outside_rating_lists
FROM latest_overall GROUP BY category_id, category
