-- Gold's measures per `grp` of the enclosing statement's relation `grouped`, in exact integers.
WITH cells AS (
  SELECT grp, unnest(['buy', 'sell', 'rate']) AS measure, unnest([10000, 10000, 100]) AS step,
         unnest([pucompramanha, puvendamanha, compramanha]) AS x
  FROM grouped
  UNION ALL SELECT grp, 'low', 10000, min(pucompramanha) FROM grouped GROUP BY grp
  UNION ALL SELECT grp, 'high', 10000, max(pucompramanha) FROM grouped GROUP BY grp
), sums AS (
  SELECT grp, measure, step, count(*) AS quotes, count(x) * step AS divisor,
         sum((try_cast(x::VARCHAR AS DECIMAL(30, 6)) * 1000000)::HUGEINT) AS micros,
         sum(x) FILTER (NOT isfinite(x)) AS not_finite
  FROM cells
  GROUP BY grp, measure, step
), means AS (
  SELECT *, coalesce(not_finite, (sign(micros) * ((2 * abs(micros) + divisor) // (2 * divisor)))
                                   ::DOUBLE / (1000000 // step)) AS mean
  FROM sums
)
SELECT unnest(grp),
       max(mean) FILTER (measure = 'buy') AS media_pucompramanha,
       max(mean) FILTER (measure = 'sell') AS media_puvendamanha,
       max(mean) FILTER (measure = 'rate') AS media_taxacompra,
       max(mean) FILTER (measure = 'low') AS min_pucompra,
       max(mean) FILTER (measure = 'high') AS max_pucompra,
       max(quotes) AS total_registros
FROM means
GROUP BY grp
