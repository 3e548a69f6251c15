-- uses: land_topic_records
WITH days AS (
    SELECT category_id, category, sent_at::DATE AS valid_from FROM land_topic_records
    WHERE topic = 'category_title' AND category_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY category_id, sent_at::DATE
        ORDER BY sent_at DESC, partition_no DESC, record_offset DESC
    )
), changes AS (
    SELECT * FROM days
    WINDOW in_order AS (PARTITION BY category_id ORDER BY valid_from)
    QUALIFY row_number() OVER in_order = 1 OR category IS DISTINCT FROM lag(category) OVER in_order
)
SELECT category_id, row_number() OVER in_order::INTEGER AS version_no, category, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY category_id ORDER BY valid_from)
