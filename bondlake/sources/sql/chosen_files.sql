SELECT * FROM csv_files
WHERE readable
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY preference, file_id) = 1
