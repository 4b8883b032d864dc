WITH valid AS $valid_records,
oldest AS (FROM valid QUALIFY recency = max(recency) OVER (PARTITION BY key_no))
SELECT n.seq, o.seq AS first_seq, n.family, n.tipo, n.data_vencimento, n.data_base,
       o.recency AS record_count, o.pucompramanha AS first_buy, o.puvendamanha AS first_sell,
       n.pucompramanha AS final_buy, n.puvendamanha AS final_sell,
       n.dt_update - o.dt_update AS delay_ms
FROM valid n JOIN oldest o USING (key_no)
WHERE n.recency = 1 AND (n.pucompramanha <> o.pucompramanha OR n.puvendamanha <> o.puvendamanha)
