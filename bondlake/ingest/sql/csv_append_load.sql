SELECT family, tipo,
       count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after,
       count(*) FILTER (dt_update IS NULL) AS null_stamps,
       max(dt_update) AS last_update
FROM (SELECT family, tipo, dt_update, false AS added FROM $source_rows
      UNION ALL
      SELECT family, tipo, dt_update, true FROM $csv_ingest)
GROUP BY family, tipo
