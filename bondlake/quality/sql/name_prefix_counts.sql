SELECT family, count(*) AS total_rows,
       count(*) FILTER (starts_with(tipo, 'Papel IPCA')) AS ipca_rows,
       count(*) FILTER (starts_with(tipo, 'Papel Prefixado')) AS pre_rows,
       total_rows - ipca_rows - pre_rows AS other_rows
FROM bronze_quotes
GROUP BY family
