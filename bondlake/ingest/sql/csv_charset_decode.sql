WITH decoded AS (
  SELECT file_id, line_no, raw_line, try(decode(raw_line)) AS utf8,
         array_to_string(list_transform(regexp_extract_all(hex(raw_line), '..'),
                                        lambda byte: chr(('0x' || byte)::INT)), '') AS latin1
  FROM csv_lines
)
SELECT file_id, line_no,
       CASE WHEN utf8 IS NULL THEN 'latin-1'
            WHEN length(utf8) = octet_length(raw_line) THEN 'ascii'
            ELSE 'utf-8' END AS charset,
       regexp_replace(regexp_replace(coalesce(utf8, latin1), '\A\x{FEFF}', ''), '\r\z', '')
         AS line_text
FROM decoded
