SELECT *, pucompramanha AS price,
       dense_rank() OVER (PARTITION BY family ORDER BY data_base) AS day_no
FROM $daily_quotes
WHERE pucompramanha > 0 AND isfinite(pucompramanha)
