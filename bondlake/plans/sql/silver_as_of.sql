WITH keys AS (
  SELECT arg_min(seq, recency) FILTER (NOT later) AS seq, bool_or(later) AS restamped_later
  FROM (SELECT *, coalesce(dt_update > epoch_ms(TIMESTAMP '2026-01-01'), false) AS later
        FROM $valid_records)
  GROUP BY key_no
)
FROM $decoded_records JOIN keys USING (seq)
