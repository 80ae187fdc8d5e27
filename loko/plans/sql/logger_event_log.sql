-- Logger events recorded as 'Logged' cells in csv data lines.
SELECT d.file_id, d.line_no, split_part(d.header[u.pos], ' (', 1) AS event, d.cells[2] AS time_text
FROM export_data_lines d JOIN export_facts f USING (file_id),
     LATERAL (SELECT generate_subscripts(d.cells, 1) AS pos, unnest(d.cells) AS cell) u
WHERE f.kind = 'csv' AND u.cell = 'Logged'
