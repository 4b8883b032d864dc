-- What the folders of a compacted Bronze hold; the number of files is open.
SELECT family, date_trunc('month', landed_at)::DATE AS landing_month, count(*) AS record_count,
       count(*) FILTER (pucompramanha IS NOT NULL AND puvendamanha IS NOT NULL) AS valid_count,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM bronze_quotes
GROUP BY family, landing_month
