WITH neighbourhoods AS (
  SELECT *, list_sort(list(price) OVER (PARTITION BY family, tipo, data_vencimento
                                        ORDER BY data_base
                                        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)) AS nearby
  FROM $priced_quotes
)
SELECT family, tipo, data_vencimento, data_base, price,
       (nearby[(len(nearby) + 1) // 2] + nearby[len(nearby) // 2 + 1]) / 2 AS local_median,
       price / local_median AS price_ratio
FROM neighbourhoods
WHERE len(nearby) >= 5 AND (price_ratio > 1.2 OR price_ratio < 0.8)
