-- uses: video_tags
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS weight
FROM video_tags AS a JOIN video_tags AS b ON a.video_id = b.video_id AND a.tag <> b.tag
GROUP BY ALL
