WITH returns AS (
  SELECT *, ln(price / lag(price) OVER (PARTITION BY family, tipo, data_vencimento
                                        ORDER BY data_base)) AS log_return
  FROM $priced_quotes
)
SELECT family, tipo, data_vencimento, data_base, price,
       avg(price) OVER (history ROWS 20 PRECEDING) AS moving_mean,
       stddev_samp(log_return) OVER (history ROWS 19 PRECEDING) * sqrt(252) AS volatility
FROM returns
WINDOW history AS (PARTITION BY family, tipo, data_vencimento ORDER BY data_base)
QUALIFY row_number() OVER history > 20
