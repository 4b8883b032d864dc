WITH quotes AS $daily_quotes, lives AS (
  SELECT family, tipo, data_vencimento, min(data_base) AS first_day, max(data_base) AS final_day
  FROM quotes GROUP BY ALL
), grid AS (
  FROM lives JOIN (SELECT DISTINCT family, data_base AS trading_day FROM quotes) USING (family)
  WHERE trading_day BETWEEN first_day AND final_day
)
SELECT g.family, g.tipo, g.data_vencimento, trading_day, data_base,
       pucompramanha, puvendamanha, compramanha, data_base < trading_day AS carried
FROM grid g ASOF JOIN quotes q
  ON g.family = q.family AND g.tipo = q.tipo AND g.data_vencimento = q.data_vencimento
 AND trading_day >= data_base
