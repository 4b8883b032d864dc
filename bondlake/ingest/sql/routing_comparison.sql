SELECT tipo, count(*) AS line_count,
       CASE WHEN tipo ILIKE '%ipca%' AND tipo ILIKE '%prefixado%' THEN 'both'
            WHEN tipo ILIKE '%ipca%' THEN 'ipca'
            WHEN tipo ILIKE '%prefixado%' THEN 'pre'
            ELSE 'none' END AS load_route,
       if(contains(tipo, 'IPCA'), 'ipca', 'pre') AS backfill_route,
       load_route = backfill_route AS routes_agree
FROM $parsed_lines
WHERE reason IS NULL
GROUP BY tipo
