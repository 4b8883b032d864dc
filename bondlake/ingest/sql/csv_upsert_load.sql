WITH newest AS (
  FROM $delivered_quotes
  QUALIFY row_number() OVER (PARTITION BY family, tipo, data_vencimento, data_base
                             ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT DISTINCT n.family, if(s.family IS NULL, 'insert', 'update') AS change_kind,
       n.* EXCLUDE (family, file_id, line_no, fetched_at),
       TIMESTAMP '2026-02-02 09:00:00' AS dt_update
FROM newest n LEFT JOIN $source_rows s USING (family, tipo, data_vencimento, data_base)
WHERE s.family IS NULL
   OR [n.compramanha, n.vendamanha, n.pucompramanha, n.puvendamanha, n.pubasemanha]
      IS DISTINCT FROM [s.compramanha, s.vendamanha, s.pucompramanha, s.puvendamanha, s.pubasemanha]
