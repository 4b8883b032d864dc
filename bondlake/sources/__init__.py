"""Quote data sources: files, database tables, topics and data lake folders."""
