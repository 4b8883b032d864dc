WITH last_lines AS (
  SELECT *, [compramanha, vendamanha, pucompramanha, puvendamanha, pubasemanha] AS numbers
  FROM $delivered_quotes
  QUALIFY line_no = max(line_no) OVER (
    PARTITION BY family, file_id, tipo, data_vencimento, data_base)
), compared AS (
  SELECT *, lag(numbers) OVER (PARTITION BY family, tipo, data_vencimento, data_base
                               ORDER BY fetched_at, file_id) AS earlier
  FROM last_lines
)
SELECT family, file_id, fetched_at,
       count(*) FILTER (earlier IS NULL) AS new_keys,
       count(*) FILTER (earlier IS NOT DISTINCT FROM numbers) AS repeated_keys,
       count(*) - new_keys - repeated_keys AS revised_keys
FROM compared
GROUP BY family, file_id, fetched_at
