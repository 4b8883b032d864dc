SELECT delivery_id,
       CASE WHEN c.file_id IS NULL THEN 'failed' WHEN c.preference = 1 THEN 'primary'
            ELSE 'fallback' END AS outcome,
       c.file_id, c.file_path,
       (SELECT count(*) FROM csv_files f
        WHERE f.delivery_id = d.delivery_id AND NOT f.readable
          AND (c.file_id IS NULL OR (f.preference, f.file_id) < (c.preference, c.file_id)))
         AS failed_attempts,
       (SELECT count(*) FROM csv_lines l WHERE l.file_id = c.file_id) AS line_count
FROM (SELECT DISTINCT delivery_id FROM csv_files) d LEFT JOIN $chosen_files c USING (delivery_id)
