WITH tied AS (
  FROM $valid_records
  QUALIFY rank() OVER (PARTITION BY key_no ORDER BY dt_update DESC NULLS LAST) = 1
)
SELECT max(seq) AS winner_seq, family, tipo, data_vencimento, data_base, dt_update,
       count(*) AS tied_records, count(DISTINCT numbers) AS variant_count,
       min(pucompramanha) AS min_buy, max(pucompramanha) AS max_buy
FROM tied
GROUP BY family, tipo, data_vencimento, data_base, dt_update
HAVING variant_count > 1
