-- Location of every temperature export from its file name.
SELECT f.file_id, (SELECT arg_min(t.canonical, t.rank) FROM name_tags t
                   WHERE t.kind = 'location' AND contains(lower(f.file_name), t.tag)) AS site_specific
FROM export_files f WHERE f.folder = 'raw_temperature'
