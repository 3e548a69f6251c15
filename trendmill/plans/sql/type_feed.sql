-- uses: readings
SELECT video_id, category_id, category, readings.* EXCLUDE (video_id, category_id)
FROM readings LEFT JOIN category_titles USING (category_id)
