-- Data lines of the raw_temperature folder (all its files are csv or txt).
SELECT d.file_id, d.line_no, d.header, d.cells FROM export_data_lines d JOIN export_facts f USING (file_id) WHERE f.folder = 'raw_temperature'
