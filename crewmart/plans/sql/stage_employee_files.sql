SELECT * EXCLUDE (line_id, line_no) FROM line_fields
