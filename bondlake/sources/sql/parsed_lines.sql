-- Every data line with its typed fields, and the first reason to reject it.
WITH split AS (
  SELECT file_id, line_no, line_text,
         list_transform(
           regexp_extract_all(';' || line_text, ';("(?:[^"]|"")*"?[^;]*|[^;]*)', 1),
           lambda field: if(starts_with(field, '"'),
                            replace(regexp_extract(field, '"((?:[^"]|"")*)', 1), '""', '"')
                              || regexp_replace(field, '"(?:[^"]|"")*"?', ''),
                            field)) AS fields
  FROM $csv_charset_decode
), wanted(place, field, kind, title) AS (
  VALUES (1, 'data_vencimento', 'date', 'Data Vencimento'),
         (2, 'data_base', 'date', 'Data Base'),
         (3, 'compramanha', 'number', 'Taxa Compra Manha'),
         (4, 'vendamanha', 'number', 'Taxa Venda Manha'),
         (5, 'pucompramanha', 'number', 'PU Compra Manha'),
         (6, 'puvendamanha', 'number', 'PU Venda Manha'),
         (7, 'pubasemanha', 'number', 'PU Base Manha'),
         (8, 'tipo', 'name', 'Tipo Titulo')
), cells AS (
  SELECT line.file_id, line.line_no, place, field, kind,
         len(line.fields) > coalesce(len(header.fields), 0) AS surplus,
         coalesce(line.fields[list_position(header.fields, title)], '') AS cell,
         trim(cell, ' ') AS trimmed,
         if(regexp_full_match(trimmed, '\d{1,2}/\d{1,2}/\d{4}'),
            try_strptime(trimmed, '%d/%m/%Y'), NULL) AS as_date,
         if(regexp_full_match(trimmed, '[+-]?\d+([,.]\d+)?'),
            try_cast(replace(trimmed, ',', '.') AS DOUBLE), NULL) AS as_number,
         kind = 'date' AND as_date IS NULL
           OR kind = 'number' AND as_number IS NULL AND trimmed NOT IN ('', 'nan') AS bad
  FROM wanted, split line
  LEFT JOIN split header ON header.file_id = line.file_id AND header.line_no = 1
  WHERE line.line_no > 1 AND line.line_text <> ''
)
SELECT file_id, line_no,
       max(as_number) FILTER (place = 3) AS compramanha,
       max(as_number) FILTER (place = 4) AS vendamanha,
       max(as_number) FILTER (place = 5) AS pucompramanha,
       max(as_number) FILTER (place = 6) AS puvendamanha,
       max(as_number) FILTER (place = 7) AS pubasemanha,
       max(as_date) FILTER (place = 1) AS data_vencimento,
       max(as_date) FILTER (place = 2) AS data_base,
       max(nullif(cell, '')) FILTER (place = 8) AS tipo,
       if(surplus, 'surplus_fields', 'bad_' || arg_min(kind, place) FILTER (bad)) AS reason,
       arg_min(field, place) FILTER (bad AND NOT surplus) AS bad_field,
       arg_min(cell, place) FILTER (bad AND NOT surplus) AS bad_value
FROM cells
GROUP BY file_id, line_no, surplus
