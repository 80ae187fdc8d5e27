-- Date text of every data line of resolved measure exports.
SELECT file_id, line_no, date_text FROM measure_lines
