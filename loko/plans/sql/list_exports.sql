-- Files of the raw_temperature folder with extension and line count.
SELECT f.file_id, f.file_name, f.extension, count(l.line_no) AS n_lines
FROM export_facts f LEFT JOIN export_lines l USING (file_id)
WHERE f.folder = 'raw_temperature'
GROUP BY f.file_id, f.file_name, f.extension
