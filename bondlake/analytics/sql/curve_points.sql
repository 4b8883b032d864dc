SELECT family, data_base, data_vencimento, days_left, avg(rate) AS rate
FROM $rated_quotes
WHERE days_left > 0
GROUP BY ALL
