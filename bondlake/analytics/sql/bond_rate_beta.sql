WITH changes AS (
  SELECT *, rate - lag(rate) OVER history AS change
  FROM $rated_quotes
  WINDOW history AS (PARTITION BY family, tipo, data_vencimento ORDER BY data_base)
  QUALIFY lag(day_no) OVER history = day_no - 1
), moves AS (
  SELECT *, avg(change) OVER (PARTITION BY family, data_base) AS family_move FROM changes
)
SELECT family, tipo, data_vencimento, count(*) AS change_count,
       regr_slope(change, family_move) AS beta, corr(change, family_move) ** 2 AS r_squared
FROM moves
GROUP BY family, tipo, data_vencimento
HAVING change_count >= 30 AND max(change) - min(change) >= 0.000001
   AND max(family_move) - min(family_move) >= 0.000001
