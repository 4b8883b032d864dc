-- Every Bronze record in Silver's columns and types.
SELECT seq, family, compramanha, epoch_ms(data_base)::DATE AS data_base,
       epoch_ms(data_vencimento)::DATE AS data_vencimento, pubasemanha, pucompramanha, puvendamanha,
       tipo, vendamanha, strftime(epoch_ms(dt_update), '%Y-%m-%d %H:%M:%S') AS dt_update
FROM bronze_quotes
