-- Each record once, with its payload as JSON if that is one complete object.
SELECT topic, partition_no, record_offset, make_timestamp(epoch_us(sent_at)) AS sent_at,
       count(*) AS deliveries,
       CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END
           AS members
FROM topic_records GROUP BY topic, partition_no, record_offset, topic_records.sent_at, payload
