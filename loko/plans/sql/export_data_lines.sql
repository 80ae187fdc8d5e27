-- Data lines of supported exports with the file's header cells.
SELECT c.file_id, c.line_no, h.cells AS header, c.cells
FROM export_cells c
LEFT JOIN export_cells h ON h.file_id = c.file_id AND h.line_no = c.header_line_no
WHERE c.line_no > c.header_line_no
