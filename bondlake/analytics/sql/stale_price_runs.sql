WITH runs AS (
  SELECT *, row_number() OVER (PARTITION BY family, tipo, data_vencimento ORDER BY data_base)
          - row_number() OVER (PARTITION BY family, tipo, data_vencimento, pucompramanha,
                               puvendamanha ORDER BY data_base) AS run
  FROM $daily_quotes
)
SELECT family, tipo, data_vencimento, min(data_base) AS run_start, max(data_base) AS run_end,
       count(*) AS quote_count, pucompramanha, puvendamanha
FROM runs
GROUP BY family, tipo, data_vencimento, pucompramanha, puvendamanha, run
HAVING quote_count >= 3
