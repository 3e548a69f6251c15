-- uses: monthly_video_tags
SELECT * FROM monthly_video_tags WHERE is_last
