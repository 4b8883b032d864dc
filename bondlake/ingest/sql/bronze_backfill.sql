SELECT if(contains(tipo, 'IPCA'), 'ipca', 'pre') AS family,
       compramanha, vendamanha, pucompramanha, puvendamanha, pubasemanha,
       epoch_ms(data_vencimento) AS data_vencimento, epoch_ms(data_base) AS data_base, tipo,
       epoch_ms(data_base + INTERVAL 161 DAY) AS dt_update
FROM $parsed_lines
WHERE reason IS NULL
