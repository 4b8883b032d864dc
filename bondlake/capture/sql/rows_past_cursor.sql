-- What a resumed capture publishes, apart from the spelling of the payload.
SELECT 'postgres-source_' || family AS topic, * EXCLUDE (family, stamped_at, cursor_at)
FROM $source_records LEFT JOIN $saved_cursors USING (family)
WHERE stamped_at > coalesce(cursor_at, '-infinity')
