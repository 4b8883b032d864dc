SELECT 'ipca' AS family, * FROM source_ipca
UNION ALL
SELECT 'pre' AS family, * FROM source_pre
