SELECT b.family, b.tipo, count(*) AS raw_rows, count(*) FILTER (recency IS NULL) AS invalid_rows,
       count(*) FILTER (recency > 1) AS removed_rows, count(*) FILTER (recency = 1) AS final_rows
FROM bronze_quotes b LEFT JOIN $valid_records USING (seq)
GROUP BY b.family, b.tipo
