-- Data lines whose time did not parse.
SELECT file_id, line_no, date_text FROM parsed_lines WHERE date_time_hst IS NULL
