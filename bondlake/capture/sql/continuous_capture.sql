-- Rows with the saved cursor's own stamp are sent too, since that cursor may have cut a load.
SELECT 'postgres-source_' || family AS topic, * EXCLUDE (family, stamped_at, cursor_at)
FROM $source_records LEFT JOIN $saved_cursors USING (family)
WHERE stamped_at >= coalesce(cursor_at, '-infinity')
UNION ALL BY NAME
SELECT 'postgres-' || source_table AS topic, tipo, COLUMNS('manha'),
       epoch_ms(date_trunc('millisecond', COLUMNS('^data_|^dt_')))
FROM source_inserts
WHERE dt_update IS NOT NULL AND source_table IN ('source_ipca', 'source_pre')
