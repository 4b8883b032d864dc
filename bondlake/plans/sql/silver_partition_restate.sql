SELECT family, date_trunc('month', data_base)::DATE AS quote_month,
       count(*) FILTER (change_kind <> 'inserted') AS rows_before,
       count(*) AS rows_after,
       count(*) FILTER (change_kind <> 'kept') AS rows_changed,
       rows_changed > 0 AS rewritten
FROM $silver_incremental_merge
GROUP BY family, quote_month
