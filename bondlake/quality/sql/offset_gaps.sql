SELECT topic, topic_partition,
       lag(msg_offset) OVER (PARTITION BY topic, topic_partition ORDER BY msg_offset) + 1
         AS gap_start,
       msg_offset - 1 AS gap_end, msg_offset - gap_start AS missing_count
FROM topic_messages
QUALIFY missing_count > 0
