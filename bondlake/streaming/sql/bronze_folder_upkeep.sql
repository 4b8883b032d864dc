WITH purged AS (
  FROM $landed_records
  SEMI JOIN (FROM topic_messages WHERE produced_at < '2026-01-15')
    USING (topic, topic_partition, msg_offset)
  QUALIFY NOT is_valid OR 1 < rank() OVER (
    PARTITION BY topic, is_valid, tipo, data_vencimento, data_base
    ORDER BY dt_update DESC NULLS LAST)
)
SELECT topic, regexp_replace(payload, '[\r\n]', ' ', 'g') AS line_text
FROM (SELECT DISTINCT * FROM topic_messages)
ANTI JOIN purged USING (topic, topic_partition, msg_offset)
WHERE payload <> ''
