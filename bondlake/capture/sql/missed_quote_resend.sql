WITH current_rows AS (
  SELECT *, [compramanha, vendamanha, pucompramanha, puvendamanha, pubasemanha] AS numbers
  FROM $source_records
  WHERE pucompramanha IS NOT NULL AND puvendamanha IS NOT NULL
  QUALIFY 1 = rank() OVER (PARTITION BY family, tipo, data_vencimento, data_base
                           ORDER BY dt_update DESC NULLS LAST)
)
SELECT s.family, if(held.seq IS NULL, 'missing', 'different') AS reason,
       s.compramanha, s.vendamanha, s.pucompramanha, s.puvendamanha, s.pubasemanha,
       s.data_vencimento, s.data_base, s.tipo,
       greatest(epoch_ms(TIMESTAMP '2026-02-02 09:00:00'), held.dt_update + 1) AS dt_update
FROM current_rows s
LEFT JOIN (FROM $valid_records WHERE recency = 1) held
  ON s.family = held.family AND s.tipo IS NOT DISTINCT FROM held.tipo
 AND s.data_vencimento IS NOT DISTINCT FROM held.data_vencimento
 AND s.data_base IS NOT DISTINCT FROM held.data_base
WINDOW same_key AS (PARTITION BY s.family, s.tipo, s.data_vencimento, s.data_base)
QUALIFY NOT bool_or(s.numbers IS NOT DISTINCT FROM held.numbers) OVER same_key
    AND 1 = row_number() OVER (
      same_key ORDER BY s.compramanha DESC NULLS LAST, s.vendamanha DESC NULLS LAST,
                        s.pucompramanha DESC, s.puvendamanha DESC, s.pubasemanha DESC NULLS LAST)
