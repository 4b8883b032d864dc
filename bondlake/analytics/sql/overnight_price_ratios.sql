-- Each price over that of the family's preceding trading day, if the bond was quoted then.
SELECT *, if(lag(day_no) OVER history = day_no - 1, price / lag(price) OVER history, NULL) AS ratio
FROM $priced_quotes
WINDOW history AS (PARTITION BY family, tipo, data_vencimento ORDER BY data_base)
