WITH landed AS (
  SELECT DISTINCT 'postgres-source_' || family AS topic, topic_partition, msg_offset, true AS found
  FROM bronze_quotes
), reached AS (
  SELECT topic, topic_partition, max(msg_offset) AS landed_offset FROM landed GROUP BY ALL
)
SELECT topic, topic_partition, count(*) AS message_count, max(msg_offset) AS end_offset,
       landed_offset, count(found) AS landed_count,
       count(*) FILTER (found IS NULL AND msg_offset < landed_offset) AS skipped_count,
       message_count - landed_count - skipped_count AS pending_count
FROM (SELECT DISTINCT topic, topic_partition, msg_offset FROM topic_messages)
LEFT JOIN landed USING (topic, topic_partition, msg_offset)
LEFT JOIN reached USING (topic, topic_partition)
GROUP BY topic, topic_partition, landed_offset
