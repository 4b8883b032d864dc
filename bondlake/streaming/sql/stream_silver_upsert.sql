WITH winners AS (
  FROM $readable_messages
  WHERE pucompramanha IS NOT NULL AND puvendamanha IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY topic, tipo, data_vencimento, data_base
    ORDER BY dt_update DESC NULLS LAST, topic_partition DESC, msg_offset DESC) = 1
)
SELECT topic, topic_partition, msg_offset, compramanha, epoch_ms(data_base)::DATE AS data_base,
       epoch_ms(data_vencimento)::DATE AS data_vencimento, pubasemanha, pucompramanha, puvendamanha,
       tipo, vendamanha, strftime(epoch_ms(dt_update), '%Y-%m-%d %H:%M:%S') AS dt_update
FROM winners
