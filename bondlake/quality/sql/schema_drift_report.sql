WITH messages AS $distinct_messages, departures AS (
  SELECT topic, produced_at, 'malformed' AS issue, '' AS field_name
  FROM messages WHERE document IS NULL
  UNION ALL
  SELECT topic, produced_at, 'missing', field_name
  FROM messages, $declared_fields WHERE NOT list_contains(json_keys(document), field_name)
  UNION ALL
  SELECT topic, produced_at, if(declared IS NULL, 'unknown', 'wrong_type'), field_name
  FROM $message_members WHERE declared IS NULL OR mistyped
)
SELECT topic, issue, field_name, count(*) AS message_count,
       min(produced_at) AS first_seen, max(produced_at) AS last_seen
FROM departures
GROUP BY topic, issue, field_name
