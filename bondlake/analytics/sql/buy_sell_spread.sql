WITH spreads AS (
  SELECT *, 10000 * (price - puvendamanha) / ((price + puvendamanha) / 2) AS spread
  FROM $priced_quotes
  WHERE puvendamanha > 0 AND isfinite(puvendamanha)
)
SELECT family, tipo, date_trunc('month', data_base)::DATE AS quote_month, count(*) AS quote_count,
       count(*) FILTER (spread < 0) AS crossed_count, avg(spread) AS mean_spread_bp,
       median(spread) AS median_spread_bp, max(spread) AS max_spread_bp
FROM spreads
GROUP BY ALL
