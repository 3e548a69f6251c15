-- uses: typed_rows
WITH cells AS (
    SELECT 'trending_feed' AS table_name, unnest([
               {'column_name': 'trending_date', 'text': raw.trending_date,
                'lost': trending_date IS NULL},
               ('publish_time', raw.publish_time, publish_time IS NULL),
               ('views', raw.views, views IS NULL),
               ('likes', raw.likes, likes IS NULL),
               ('dislikes', raw.dislikes, dislikes IS NULL),
               ('comment_count', raw.comment_count, comment_count IS NULL),
               ('comments_disabled', raw.comments_disabled, comments_disabled IS NULL),
               ('ratings_disabled', raw.ratings_disabled, ratings_disabled IS NULL),
               ('video_id', video_id, false), ('title', title, false), ('tags', tags, false),
               ('channel_title', channel_title, false), ('category_id', category_id, false),
               ('description', raw.description, false)
           ], recursive := true)
    FROM typed_rows WHERE update_id IS NULL
    UNION ALL SELECT 'category_titles', 'category_id', category_id, false FROM category_titles
    UNION ALL SELECT 'category_titles', 'category', category, false FROM category_titles
), names AS (
    SELECT 'trending_feed' AS table_name, column_name FROM (DESCRIBE trending_feed)
    UNION ALL SELECT 'category_titles', column_name FROM (DESCRIBE category_titles)
)
SELECT table_name, column_name, count(lost) AS row_count,
       count(lost) FILTER (text IS NULL) AS null_count,
       count(*) FILTER (text = '') AS empty_count,
       count(text) FILTER (lost) AS unreadable_count,
       count(DISTINCT text) AS distinct_count, max(length(text))::INTEGER AS max_length
FROM names LEFT JOIN cells USING (table_name, column_name) GROUP BY table_name, column_name
