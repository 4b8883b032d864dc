SELECT topic, topic_partition, msg_offset,
       try_cast(document ->> 'CompraManha' AS DOUBLE) AS compramanha,
       try_cast(document ->> 'VendaManha' AS DOUBLE) AS vendamanha,
       try_cast(document ->> 'PUCompraManha' AS DOUBLE) AS pucompramanha,
       try_cast(document ->> 'PUVendaManha' AS DOUBLE) AS puvendamanha,
       try_cast(document ->> 'PUBaseManha' AS DOUBLE) AS pubasemanha,
       try_cast(document ->> 'Data_Vencimento' AS BIGINT) AS data_vencimento,
       try_cast(document ->> 'Data_Base' AS BIGINT) AS data_base,
       document ->> 'Tipo' AS tipo,
       try_cast(document ->> 'dt_update' AS BIGINT) AS dt_update
FROM $distinct_messages
ANTI JOIN (FROM $message_members WHERE mistyped) USING (topic, topic_partition, msg_offset)
WHERE document IS NOT NULL
