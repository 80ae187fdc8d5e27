-- Data lines of resolved measure exports: date text and measure value, with the file's tags.
SELECT d.file_id, d.line_no, f.deployment_id,
       CASE f.folder WHEN 'raw_temperature' THEN 'temperature' WHEN 'raw_pH' THEN 'pH' ELSE 'oxygen' END AS variable,
       (SELECT arg_min(t.canonical, t.rank) FROM name_tags t WHERE t.kind = 'site' AND contains(lower(f.file_name), t.tag)) AS site,
       CASE WHEN f.folder = 'raw_temperature' THEN
            (SELECT arg_min(t.canonical, t.rank) FROM name_tags t WHERE t.kind = 'location' AND contains(lower(f.file_name), t.tag)) END AS site_specific,
       coalesce(d.cells[r.date_pos], '') || CASE WHEN r.time_pos IS NOT NULL THEN ' ' || coalesce(d.cells[r.time_pos], '') ELSE '' END AS date_text,
       CASE WHEN regexp_full_match(trim(d.cells[r.measure_pos]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(d.cells[r.measure_pos]) AS DOUBLE) END AS value
FROM export_data_lines d
JOIN resolved_columns r USING (file_id)
JOIN export_facts f USING (file_id)
WHERE r.error IS NULL
