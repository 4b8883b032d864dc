SELECT family, tipo, data_vencimento, data_base, lag(data_base) OVER history AS previous_date,
       price, price / lag(price) OVER history - 1 AS price_return,
       if(isfinite(compramanha) AND isfinite(lag(compramanha) OVER history),
          100 * (compramanha - lag(compramanha) OVER history), NULL) AS rate_change_bp
FROM $priced_quotes
WINDOW history AS (PARTITION BY family, tipo, data_vencimento ORDER BY data_base)
QUALIFY previous_date IS NOT NULL
