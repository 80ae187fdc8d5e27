-- Pond of every export from its file name.
SELECT f.file_id, (SELECT arg_min(t.canonical, t.rank) FROM name_tags t
                   WHERE t.kind = 'site' AND contains(lower(f.file_name), t.tag)) AS site
FROM export_files f
