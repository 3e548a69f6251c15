WITH in_feed AS (
    SELECT category_id, count(*) AS n, count(DISTINCT video_id) AS ids
    FROM trending_feed GROUP BY category_id
)
SELECT coalesce(in_feed.category_id, listed.category_id) AS category_id, category,
       CASE WHEN n IS NULL THEN 'unused' WHEN listed.category_id IS NULL THEN 'unlisted'
            ELSE 'used' END AS status,
       coalesce(n, 0) AS feed_rows, coalesce(ids, 0) AS videos,
       (SELECT count(*) > 1 FROM category_titles AS other WHERE other.category = listed.category)
           AS shared_title
FROM in_feed FULL JOIN category_titles AS listed ON listed.category_id = in_feed.category_id
