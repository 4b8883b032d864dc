WITH source AS (
  SELECT *, [compramanha, vendamanha, pucompramanha, puvendamanha, pubasemanha] AS numbers,
         rank() OVER (PARTITION BY family, tipo, data_vencimento, data_base
                      ORDER BY dt_update DESC NULLS LAST) = 1 AS is_newest
  FROM $source_records
  WHERE pucompramanha IS NOT NULL AND puvendamanha IS NOT NULL
)
SELECT coalesce(s.family, v.family) AS family, coalesce(s.tipo, v.tipo) AS tipo,
       coalesce(s.data_vencimento, v.data_vencimento) AS data_vencimento,
       coalesce(s.data_base, v.data_base) AS data_base,
       CASE WHEN max(seq) IS NULL THEN 'only_source'
            WHEN count(s.family) = 0 THEN 'only_silver'
            WHEN NOT bool_or(is_newest AND s.numbers IS NOT DISTINCT FROM v.numbers)
              THEN 'different' END AS status,
       count(s.family) AS source_rows, max(seq) AS silver_seq
FROM source s FULL JOIN (FROM $valid_records WHERE recency = 1) v
  ON s.family = v.family AND s.tipo IS NOT DISTINCT FROM v.tipo
 AND s.data_vencimento IS NOT DISTINCT FROM v.data_vencimento
 AND s.data_base IS NOT DISTINCT FROM v.data_base
GROUP BY 1, 2, 3, 4
HAVING status IS NOT NULL
