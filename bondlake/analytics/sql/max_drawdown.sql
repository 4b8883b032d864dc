WITH peaks AS (
  SELECT *, max(price) OVER (PARTITION BY family, tipo, data_vencimento ORDER BY data_base) AS peak,
         1 - price / peak AS fall
  FROM $priced_quotes
), troughs AS (
  FROM peaks
  QUALIFY row_number() OVER (PARTITION BY family, tipo, data_vencimento
                             ORDER BY fall DESC, data_base) = 1
)
SELECT family, tipo, data_vencimento, t.fall AS max_drawdown,
       min(q.data_base) FILTER (t.fall > 0 AND q.price = t.peak) AS peak_date,
       min(t.data_base) FILTER (t.fall > 0) AS trough_date,
       min(q.data_base) FILTER (t.fall > 0 AND q.data_base > t.data_base AND q.price >= t.peak)
         AS recovery_date
FROM troughs t JOIN peaks q USING (family, tipo, data_vencimento)
GROUP BY family, tipo, data_vencimento, t.fall
