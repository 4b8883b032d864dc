SELECT 'source_' || families.family AS source_table,
       count(s.family) AS row_count,
       count(DISTINCT (tipo, data_vencimento, data_base)) FILTER (s.family IS NOT NULL)
         AS distinct_keys,
       count(s.family) FILTER (dt_update IS NULL) AS null_stamps,
       min(dt_update) AS first_update, max(dt_update) AS last_update, max(data_base) AS last_quote
FROM (VALUES ('ipca'), ('pre')) families(family) LEFT JOIN $source_rows s USING (family)
GROUP BY families.family
