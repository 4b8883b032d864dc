SELECT * EXCLUDE (seq) FROM $silver_rows
