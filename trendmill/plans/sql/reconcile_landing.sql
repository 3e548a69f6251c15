-- uses: distinct_topic_records
SELECT topic, partition_no, count(*) AS records, count(members) AS landed,
       count(*) - count(members) AS quarantined,
       0::BIGINT AS missing, 0::BIGINT AS doubled, 0::BIGINT AS never_sent
FROM distinct_topic_records WHERE topic IN ('videos', 'category_title') GROUP BY topic, partition_no
