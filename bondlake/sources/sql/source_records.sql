-- Source rows in epoch milliseconds; `stamped_at` keeps the exact stamp.
SELECT * REPLACE (
         epoch_ms(date_trunc('millisecond', data_vencimento)) AS data_vencimento,
         epoch_ms(date_trunc('millisecond', data_base)) AS data_base,
         epoch_ms(date_trunc('millisecond', dt_update)) AS dt_update),
       s.dt_update AS stamped_at
FROM $source_rows s
