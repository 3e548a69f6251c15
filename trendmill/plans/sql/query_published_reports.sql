-- uses: insights_job
SELECT CASE report_id WHEN 'top3Channels' THEN 'channel' WHEN 'top3Categories' THEN 'category'
                      ELSE 'video' END AS entity_kind,
       entity, count(*) AS entries, count(DISTINCT (report_id, section)) AS lists,
       min(place) AS best_place,
       string_agg(DISTINCT report_id, ',' ORDER BY report_id) AS report_ids
FROM insights_job GROUP BY entity_kind, entity
