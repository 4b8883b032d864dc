-- The well-formed lines of each delivery's chosen file, once for each family they load into.
SELECT family, lines.* EXCLUDE (reason, bad_field, bad_value), fetched_at
FROM $parsed_lines lines
JOIN $chosen_files USING (file_id)
JOIN (VALUES ('ipca', '%ipca%'), ('pre', '%prefixado%')) routes(family, pattern)
  ON tipo ILIKE pattern
WHERE reason IS NULL
