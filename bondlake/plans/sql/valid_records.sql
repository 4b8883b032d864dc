-- Bronze records with both prices; `recency` is 1 for the newest of each family and key.
SELECT *, [compramanha, vendamanha, pucompramanha, puvendamanha, pubasemanha] AS numbers,
       dense_rank() OVER (ORDER BY family, tipo, data_vencimento, data_base) AS key_no,
       row_number() OVER (PARTITION BY family, tipo, data_vencimento, data_base
                          ORDER BY dt_update DESC NULLS LAST, seq DESC) AS recency
FROM bronze_quotes
WHERE pucompramanha IS NOT NULL AND puvendamanha IS NOT NULL
