-- Layout, header width, data lines and line endings of every export.
SELECT f.file_id,
       CASE WHEN f.kind IS NULL THEN 'unsupported'
            WHEN f.kind = 'csv' AND f.header_line_no = 2 THEN 'titled_csv' WHEN f.kind = 'csv' THEN 'csv'
            WHEN f.header_line_no = 2 THEN 'serial_txt' ELSE 'txt' END AS layout,
       CAST(CASE WHEN f.kind IS NOT NULL THEN coalesce(len(h.cells), 0) END AS INTEGER) AS header_width,
       CASE WHEN f.kind IS NULL THEN 0 ELSE (SELECT count(*) FROM export_lines l WHERE l.file_id = f.file_id AND l.line_no > f.header_line_no) END AS n_data_lines,
       coalesce((SELECT bool_or(ends_with(l.line, chr(13))) FROM export_lines l WHERE l.file_id = f.file_id), false) AS crlf
FROM export_facts f
LEFT JOIN export_cells h ON h.file_id = f.file_id AND h.line_no = f.header_line_no
