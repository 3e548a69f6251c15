-- uses: typed_rows
SELECT typed_rows.*, category,
       concat_ws(',',
           CASE WHEN coalesce(video_id, '') IN ('', '#NAME?') THEN 'video_id' END,
           CASE WHEN trending_date IS NULL THEN 'trending_date' END,
           CASE WHEN publish_time IS NULL THEN 'publish_time' END,
           CASE WHEN (views >= 0 AND likes >= 0 AND dislikes >= 0 AND comment_count >= 0)
                     IS NOT TRUE THEN 'counter' END,
           CASE WHEN comments_disabled IS NULL OR ratings_disabled IS NULL THEN 'flag' END,
           CASE WHEN listed.category_id IS NULL THEN 'category' END
       ) AS reasons
FROM typed_rows LEFT JOIN category_titles AS listed ON listed.category_id = typed_rows.category_id
WHERE update_id IS NULL
