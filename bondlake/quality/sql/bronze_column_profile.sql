WITH cells AS (
  SELECT family,
         unnest(['compramanha', 'vendamanha', 'pucompramanha', 'puvendamanha', 'pubasemanha',
                 'data_vencimento', 'data_base', 'dt_update']) AS column_name,
         unnest([compramanha, vendamanha, pucompramanha, puvendamanha, pubasemanha,
                 data_vencimento, data_base, dt_update]) AS size,
         NULL AS name
  FROM bronze_quotes
  UNION ALL
  SELECT family, 'tipo', length(tipo), tipo FROM bronze_quotes
)
SELECT family, column_name, count(*) AS row_count, count(*) FILTER (size IS NULL) AS null_count,
       count(*) FILTER (isnan(size)) AS nan_count,
       count(DISTINCT (size, name)) FILTER (NOT isnan(size)) AS distinct_count,
       min(size) FILTER (NOT isnan(size)) AS min_value,
       max(size) FILTER (NOT isnan(size)) AS max_value
FROM cells
GROUP BY family, column_name
