WITH pauses AS (
  SELECT topic, produced_at,
         produced_at - lag(produced_at) OVER (PARTITION BY topic ORDER BY produced_at) AS pause
  FROM (SELECT DISTINCT * FROM topic_messages)
), bursts AS (
  SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTE)
              OVER (PARTITION BY topic ORDER BY produced_at) AS burst
  FROM pauses
)
SELECT topic, min(produced_at) AS burst_start, max(produced_at) AS burst_end,
       count(*) AS message_count
FROM bursts
GROUP BY topic, burst
