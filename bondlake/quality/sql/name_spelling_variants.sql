-- DuckDB has only NFC. Of what NFKC adds, this covers the several kinds of space.
WITH spellings AS (
  SELECT family, tipo,
         trim(regexp_replace(lower(nfc_normalize(tipo)), '[\s\p{Z}]+', ' ', 'g')) AS normal_name,
         count(*) AS record_count
  FROM bronze_quotes
  WHERE tipo IS NOT NULL
  GROUP BY family, tipo
)
SELECT *, first(tipo) OVER (same_name ORDER BY record_count DESC, tipo) AS usual_tipo
FROM spellings
WINDOW same_name AS (PARTITION BY family, normal_name)
QUALIFY count(*) OVER same_name > 1
