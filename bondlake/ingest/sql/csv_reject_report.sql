SELECT file_id, line_no, reason, bad_field, bad_value FROM $parsed_lines WHERE reason IS NOT NULL
