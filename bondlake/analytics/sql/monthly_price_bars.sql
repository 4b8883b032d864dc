SELECT family, tipo, data_vencimento, date_trunc('month', data_base)::DATE AS quote_month,
       arg_min(price, data_base) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, data_base) AS close_price, avg(price) AS mean_price, count(*) AS quote_count
FROM $priced_quotes
GROUP BY ALL
