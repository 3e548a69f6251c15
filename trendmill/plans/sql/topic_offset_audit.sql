WITH once AS (
    SELECT topic, partition_no, record_offset, sent_at, count(*) AS n
    FROM topic_records GROUP BY ALL
), compared AS (
    SELECT *, record_offset - lag(record_offset) OVER in_order > 1 AS gap,
           sent_at < lag(sent_at) OVER in_order AS early
    FROM once WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY record_offset)
)
SELECT topic, partition_no, sum(n)::BIGINT AS deliveries, count(*) AS records,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       last_offset - first_offset + 1 - records AS missing_offsets,
       count(*) FILTER (gap) AS gaps, count(*) FILTER (early) AS out_of_order
FROM compared GROUP BY topic, partition_no
