WITH grouped AS (
  SELECT {'family': replace(topic, 'postgres-source_', ''), 'tipo': tipo} AS grp, *
  FROM $landed_records
  WHERE is_valid
  QUALIFY 1 = row_number() OVER (
    PARTITION BY topic, tipo, data_vencimento, data_base
    ORDER BY dt_update DESC NULLS LAST, compramanha DESC NULLS LAST, vendamanha DESC NULLS LAST,
             pucompramanha DESC, puvendamanha DESC, pubasemanha DESC NULLS LAST)
)
SELECT row_number() OVER (ORDER BY media_pucompramanha DESC, tipo NULLS FIRST, family)
       AS report_rank, family, tipo, total_registros, media_pucompramanha, media_taxacompra
FROM $gold_measures
