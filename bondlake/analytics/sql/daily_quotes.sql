-- The newest valid record of each bond and calendar day.
SELECT family, tipo, epoch_ms(b.data_vencimento)::DATE AS data_vencimento,
       epoch_ms(b.data_base)::DATE AS data_base,
       compramanha, vendamanha, pucompramanha, puvendamanha, pubasemanha
FROM bronze_quotes b
WHERE tipo IS NOT NULL AND b.data_vencimento IS NOT NULL AND b.data_base IS NOT NULL
  AND pucompramanha IS NOT NULL AND puvendamanha IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY family, tipo, epoch_ms(b.data_vencimento)::DATE, epoch_ms(b.data_base)::DATE
  ORDER BY dt_update DESC NULLS LAST, seq DESC) = 1
