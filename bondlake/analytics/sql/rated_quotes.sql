SELECT *, compramanha AS rate, data_vencimento - data_base AS days_left,
       dense_rank() OVER (PARTITION BY family ORDER BY data_base) AS day_no
FROM $daily_quotes
WHERE isfinite(compramanha)
