-- The messages that are readable once their line breaks have become spaces.
WITH topic_messages AS (
  SELECT * REPLACE (regexp_replace(payload, '[\r\n]', ' ', 'g') AS payload) FROM main.topic_messages
)
SELECT *, pucompramanha IS NOT NULL AND puvendamanha IS NOT NULL AS is_valid FROM $readable_messages
