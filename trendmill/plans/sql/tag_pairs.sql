-- uses: tag_links, rollup_tag
SELECT tag_a, tag_b, weight AS videos_both, a.videos AS videos_a, b.videos AS videos_b,
       weight * (SELECT count(DISTINCT video_id) FROM video_tags) / (a.videos * b.videos) AS lift
FROM tag_links JOIN rollup_tag AS a ON a.tag = tag_a JOIN rollup_tag AS b ON b.tag = tag_b
WHERE tag_a < tag_b AND weight >= 3
