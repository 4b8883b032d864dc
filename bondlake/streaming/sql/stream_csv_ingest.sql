SELECT file_id, count(line_no) AS data_lines, count(reason) AS rejected_lines,
       count(*) FILTER (reason IS NULL AND tipo ILIKE '%ipca%') AS ipca_rows,
       count(*) FILTER (reason IS NULL AND tipo ILIKE '%prefixado%') AS pre_rows,
       count(line_no) FILTER (
         reason IS NULL AND NOT regexp_matches(coalesce(tipo, ''), '(?i)ipca|prefixado'))
         AS unrouted_lines
FROM $chosen_files LEFT JOIN $parsed_lines USING (file_id)
GROUP BY file_id
