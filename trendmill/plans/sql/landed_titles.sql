-- uses: land_topic_records
-- Takes the place of category_titles: the title sent last for each id.
SELECT category_id, category FROM land_topic_records
WHERE topic = 'category_title' AND category_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY category_id ORDER BY sent_at DESC, partition_no DESC, record_offset DESC
)
