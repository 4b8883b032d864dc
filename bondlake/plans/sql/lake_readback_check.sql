SELECT family, unnest(['silver', 'gold']) AS layer, unnest([silver_rows, gold_rows]) AS row_count,
       silver_rows AS quotes_covered
FROM $lake_full_refresh
