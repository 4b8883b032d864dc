WITH stamps AS (
  FROM $valid_records
  WHERE dt_update IS NOT NULL
  QUALIFY seq = max(seq) OVER (PARTITION BY key_no, dt_update)
), starts AS (
  FROM stamps
  QUALIFY numbers IS DISTINCT FROM lag(numbers) OVER (PARTITION BY key_no ORDER BY dt_update)
)
SELECT seq, family, tipo, data_vencimento, data_base,
       compramanha, vendamanha, pucompramanha, puvendamanha, pubasemanha,
       (row_number() OVER versions)::INT AS version_no,
       dt_update AS valid_from, lead(dt_update) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY key_no ORDER BY dt_update)
