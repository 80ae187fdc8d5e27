-- Every line of a supported export split into cells (csv: commas outside quotes; txt: tabs).
SELECT f.file_id, l.line_no, f.kind, f.header_line_no,
       CASE WHEN f.kind = 'csv' THEN list_transform(
                regexp_extract_all(',' || regexp_replace(regexp_replace(l.line, '^' || chr(65279), ''), '\r$', ''), ',((?:"[^"]*"|[^,"]|"[^"]*$)*)', 1),
                lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
                          THEN replace(substring(c, 2, length(c) - 2), '""', '"') ELSE c END)
            ELSE string_split(regexp_replace(regexp_replace(l.line, '^' || chr(65279), ''), '\r$', ''), chr(9)) END AS cells
FROM export_lines l JOIN export_facts f USING (file_id)
WHERE f.kind IS NOT NULL
