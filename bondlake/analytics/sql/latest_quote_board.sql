SELECT *, (max(data_base) OVER (PARTITION BY family) - data_base)::INT AS age_days
FROM $daily_quotes
QUALIFY data_base = max(data_base) OVER (PARTITION BY family, tipo, data_vencimento)
