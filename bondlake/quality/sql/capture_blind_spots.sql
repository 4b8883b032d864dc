WITH landed AS (
  SELECT (family, tipo, data_vencimento, data_base, dt_update) AS version,
         [compramanha, vendamanha, pucompramanha, puvendamanha, pubasemanha] AS numbers
  FROM bronze_quotes
), candidates AS (
  SELECT *, (family, tipo, data_vencimento, data_base, dt_update) AS version,
         [compramanha, vendamanha, pucompramanha, puvendamanha, pubasemanha] AS numbers
  FROM $source_records LEFT JOIN $saved_cursors USING (family)
  WHERE stamped_at IS NULL OR stamped_at <= cursor_at
)
SELECT family,
       CASE WHEN dt_update IS NULL THEN 'null_stamp'
            WHEN EXISTS (FROM landed l WHERE l.version IS NOT DISTINCT FROM c.version)
              THEN 'silent_update'
            ELSE 'not_landed' END AS reason,
       * EXCLUDE (family, stamped_at, cursor_at, version, numbers)
FROM candidates c
WHERE NOT EXISTS (FROM landed l WHERE l.version IS NOT DISTINCT FROM c.version
                                  AND l.numbers IS NOT DISTINCT FROM c.numbers)
