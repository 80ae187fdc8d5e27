-- Header and cells of every data line of csv exports.
SELECT d.file_id, d.line_no, d.header, d.cells FROM export_data_lines d JOIN export_facts f USING (file_id) WHERE f.kind = 'csv'
