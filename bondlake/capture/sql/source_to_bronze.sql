SELECT 'postgres-source_' || family AS topic, * EXCLUDE (family, stamped_at)
FROM $source_records
WHERE stamped_at IS NOT NULL
