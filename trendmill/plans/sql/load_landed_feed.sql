-- uses: landed_titles, typed_rows
SELECT raw.partition_no, raw.record_offset, video_id, category_id, category,
       typed_rows.* EXCLUDE (update_id, delivered_at, raw, video_id, category_id)
FROM typed_rows LEFT JOIN landed_titles USING (category_id)
