WITH ranked AS (
  SELECT seq, row_number() OVER (PARTITION BY family ORDER BY data_base NULLS FIRST,
                                 tipo NULLS FIRST, data_vencimento NULLS FIRST)::INT AS row_rank
  FROM $valid_records
  WHERE recency = 1
)
SELECT family, row_rank, d.* EXCLUDE (seq, family)
FROM ranked JOIN $decoded_records d USING (seq)
WHERE row_rank <= 5
