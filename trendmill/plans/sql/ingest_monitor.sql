-- uses: distinct_topic_records
WITH delays AS (
    SELECT *, sent_at::DATE AS sent_date, members ->> 'trending_date' AS day_text,
           CASE WHEN regexp_full_match(day_text, '\d\d\.\d\d\.\d\d')
                THEN sent_date - try_strptime('20' || day_text, '%Y.%d.%m')::DATE END AS delay
    FROM distinct_topic_records
)
SELECT topic, sent_date, sum(deliveries)::BIGINT AS deliveries, count(*) AS records,
       count(*) FILTER (members IS NULL) AS unreadable_records,
       count(*) FILTER (delay > 1) AS late_records, max(delay)::INTEGER AS max_delay_days
FROM delays GROUP BY topic, sent_date
