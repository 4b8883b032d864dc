SELECT family, data_base, if(ratio > 1, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY family, data_base, ratio > 1
                          ORDER BY abs(ratio - 1) DESC, tipo, data_vencimento)::INT AS move_rank,
       tipo, data_vencimento, ratio - 1 AS price_return
FROM $overnight_price_ratios
WHERE ratio <> 1
QUALIFY move_rank <= 5
