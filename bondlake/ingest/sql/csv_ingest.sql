SELECT * EXCLUDE (file_id, line_no, fetched_at), TIMESTAMP '2026-02-02 09:00:00' AS dt_update
FROM $delivered_quotes
