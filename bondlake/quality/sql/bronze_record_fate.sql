WITH valid AS $valid_records
SELECT b.seq, b.family,
       CASE WHEN own.seq IS NULL THEN 'invalid'
            WHEN own.recency = 1 THEN 'kept'
            WHEN own.numbers IS DISTINCT FROM winner.numbers THEN 'superseded'
            WHEN own.dt_update IS DISTINCT FROM winner.dt_update THEN 'restamped'
            ELSE 'copy' END AS fate,
       winner.seq AS winner_seq
FROM bronze_quotes b
LEFT JOIN valid own ON own.seq = b.seq
LEFT JOIN (FROM valid WHERE recency = 1) winner
  ON winner.family = b.family AND winner.tipo IS NOT DISTINCT FROM b.tipo
 AND winner.data_vencimento IS NOT DISTINCT FROM b.data_vencimento
 AND winner.data_base IS NOT DISTINCT FROM b.data_base
