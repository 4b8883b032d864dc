WITH records AS (
  SELECT family, landed_at::DATE AS landing_date,
         epoch_ms(date_trunc('millisecond', landed_at)) - dt_update AS lag,
         dt_update < max(dt_update) OVER (
           PARTITION BY family, tipo, data_vencimento, data_base ORDER BY epoch_us(landed_at)
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overtaken
  FROM bronze_quotes
  WHERE dt_update IS NOT NULL
)
SELECT family, landing_date, count(*) AS record_count,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_ms,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag_ms,
       max(lag) AS max_lag_ms, count(*) FILTER (overtaken) AS out_of_order
FROM records
GROUP BY family, landing_date
