SELECT topic, regexp_replace(payload, '[\r\n]', ' ', 'g') AS line_text
FROM (SELECT DISTINCT * FROM topic_messages)
WHERE payload <> ''
