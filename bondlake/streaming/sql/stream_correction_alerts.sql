SELECT family, tipo, data_vencimento, data_base,
       min(pucompramanha) AS low_price, max(pucompramanha) AS high_price,
       arg_min(pucompramanha, recency) AS current_price, count(*) AS record_count
FROM $valid_records
WHERE pucompramanha > 0 AND isfinite(pucompramanha)
GROUP BY ALL
HAVING high_price / low_price > 1.02
