SELECT family, tipo, data_vencimento, min(trading_day) AS gap_start, max(trading_day) AS gap_end,
       count(*) AS missing_days
FROM $quote_forward_fill
WHERE carried
GROUP BY family, tipo, data_vencimento, data_base
