-- Parsed time of every data line of resolved measure exports.
SELECT file_id, line_no, date_time_hst FROM parsed_lines
