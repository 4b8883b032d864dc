SELECT replace(source_table, 'source_', '') AS family, cursor_at
FROM capture_cursors
QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY committed_at DESC, commit_id DESC) = 1
