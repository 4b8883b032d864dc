SELECT m.topic, date_trunc('hour', produced_at) AS hour_start, count(*) AS message_count,
       count(*) - count(r.topic) AS unreadable_count,
       count(r.topic) FILTER (pucompramanha IS NULL OR puvendamanha IS NULL) AS invalid_count,
       message_count - unreadable_count - invalid_count AS valid_count
FROM $distinct_messages m LEFT JOIN $readable_messages r USING (topic, topic_partition, msg_offset)
GROUP BY m.topic, hour_start
