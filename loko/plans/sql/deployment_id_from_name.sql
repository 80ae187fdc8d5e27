-- Deployment id of every export.
SELECT file_id, lower(split_part(file_name, '.', 1)) AS deployment_id FROM export_files
