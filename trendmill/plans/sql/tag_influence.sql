-- uses: tag_links
WITH RECURSIVE nodes AS (
    SELECT tag_a AS tag, count(*) AS neighbours, sum(weight)::BIGINT AS strength,
           count(*) OVER () AS n
    FROM tag_links GROUP BY tag_a
), scores AS (
    SELECT 0 AS iteration, tag, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, tag_b, 0.15::DOUBLE / n + 0.85 * sum(score * weight / strength)
    FROM scores JOIN nodes USING (tag) JOIN tag_links ON tag_a = tag
    WHERE iteration < 10 GROUP BY iteration, tag_b, n
)
SELECT tag, neighbours, strength, score FROM nodes JOIN scores USING (tag) WHERE iteration = 10
