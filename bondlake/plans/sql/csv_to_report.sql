WITH grouped AS (
  SELECT {'family': family, 'tipo': tipo} AS grp, *
  FROM $delivered_quotes
  WHERE pucompramanha IS NOT NULL AND puvendamanha IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY family, tipo, data_vencimento, data_base
    ORDER BY date_trunc('millisecond', fetched_at) DESC, compramanha DESC NULLS LAST,
             vendamanha DESC NULLS LAST, pucompramanha DESC, puvendamanha DESC,
             pubasemanha DESC NULLS LAST) = 1
)
SELECT tipo, total_registros, media_pucompramanha, media_taxacompra
FROM $gold_measures
ORDER BY media_pucompramanha DESC, tipo
