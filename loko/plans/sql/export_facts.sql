-- Per export file: extension, reader kind, deployment id, first lines, header line and header cells.
WITH cleaned AS (
    SELECT file_id, line_no, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS text
    FROM export_lines WHERE line_no <= 2
),
heads AS (
    SELECT file_id, max(text) FILTER (WHERE line_no = 1) AS line1, max(text) FILTER (WHERE line_no = 2) AS line2
    FROM cleaned GROUP BY file_id
),
files AS (
    SELECT file_id, folder, file_name, received_at,
           CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '\.([^.]*)$', 1) ELSE '' END AS extension,
           lower(split_part(file_name, '.', 1)) AS deployment_id
    FROM export_files
),
typed AS (
    SELECT f.*, CASE WHEN extension IN ('csv', 'txt') THEN extension END AS kind, h.line1, h.line2
    FROM files f LEFT JOIN heads h USING (file_id)
),
numbered AS (
    SELECT *, CASE WHEN kind IS NULL THEN NULL
                   WHEN (kind = 'csv' AND starts_with(line1, '"Plot Title')) OR (kind = 'txt' AND starts_with(line1, 'Serial')) THEN 2
                   ELSE 1 END AS header_line_no
    FROM typed
)
SELECT *,
       CASE WHEN header_line_no = 2 THEN line2 WHEN header_line_no = 1 THEN line1 END AS header_text
FROM numbered
