SELECT seq, family, if(landed_at >= '2026-01-01', 'recent', 'current_at_cutoff') AS reason,
       landed_at, compramanha, vendamanha, pucompramanha, puvendamanha, pubasemanha,
       data_vencimento, data_base, tipo, dt_update
FROM bronze_quotes
WHERE landed_at >= '2026-01-01'
   OR seq IN (SELECT arg_min(seq, recency) FROM $valid_records
              WHERE landed_at < '2026-01-01' GROUP BY key_no)
