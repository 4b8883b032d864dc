SELECT DISTINCT topic, topic_partition, msg_offset, produced_at
FROM topic_messages m
WHERE payload <> '' AND NOT EXISTS (
  FROM bronze_quotes b
  WHERE 'postgres-source_' || b.family = m.topic
    AND b.topic_partition = m.topic_partition AND b.msg_offset = m.msg_offset
    AND b.landed_at BETWEEN m.produced_at - INTERVAL 1 HOUR AND m.produced_at + INTERVAL 1 HOUR)
