FROM $silver_rows
WHERE seq NOT IN (
  SELECT seq FROM bronze_quotes b SEMI JOIN $source_records s
    ON b.family = s.family AND b.tipo IS NOT DISTINCT FROM s.tipo
   AND b.data_vencimento IS NOT DISTINCT FROM s.data_vencimento
   AND b.data_base IS NOT DISTINCT FROM s.data_base)
