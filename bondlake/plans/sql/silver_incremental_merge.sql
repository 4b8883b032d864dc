WITH keys AS (
  SELECT arg_min(seq, recency) AS seq,
         arg_min(seq, recency) FILTER (landed_at < '2026-01-01') AS first_seq
  FROM $valid_records
  GROUP BY key_no
)
SELECT seq, family,
       CASE WHEN first_seq = seq THEN 'kept' WHEN first_seq IS NULL THEN 'inserted'
            ELSE 'updated' END AS change_kind,
       d.* EXCLUDE (seq, family)
FROM $decoded_records d JOIN keys USING (seq)
