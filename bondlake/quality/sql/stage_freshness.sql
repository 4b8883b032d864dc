WITH quotes AS (
  SELECT family, 'files' AS stage, data_base::DATE AS data_base FROM $delivered_quotes
  UNION ALL SELECT family, 'source', data_base::DATE FROM $source_rows
  UNION ALL SELECT replace(topic, 'postgres-source_', ''), 'topic', epoch_ms(data_base)::DATE
            FROM $readable_messages
  UNION ALL SELECT family, 'bronze', data_base FROM $decoded_records
  UNION ALL SELECT family, 'silver', data_base FROM $silver_rows
)
SELECT family, stage, count(quotes.stage) AS row_count, max(data_base) AS last_quote,
       (max(last_quote) OVER (PARTITION BY family) - last_quote)::INT AS days_behind
FROM (SELECT family FROM quotes UNION VALUES ('ipca'), ('pre'))
CROSS JOIN (SELECT unnest(['files', 'source', 'topic', 'bronze', 'silver']) AS stage)
LEFT JOIN quotes USING (family, stage)
GROUP BY family, stage
