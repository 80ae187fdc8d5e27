-- Header cells of csv and txt exports with their snake_case names, repeats numbered.
WITH cells AS (
    SELECT f.file_id, f.folder, u.position, u.raw
    FROM export_facts f
    JOIN export_cells c ON c.file_id = f.file_id AND c.line_no = f.header_line_no,
    LATERAL (SELECT generate_subscripts(c.cells, 1) AS position, unnest(c.cells) AS raw) u
),
steps AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(strip_accents(raw), '[^\x00-\x7F]', '', 'g'), '#', ' number ', 'g'), '%', ' percent ', 'g') AS s1
    FROM cells
),
base AS (
    SELECT *, regexp_replace(regexp_replace(lower(regexp_replace(s1, '([a-z0-9])([A-Z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS s2
    FROM steps
),
named AS (
    SELECT file_id, folder, position, raw,
           CASE WHEN s2 = '' THEN 'x' WHEN regexp_matches(s2, '^[0-9]') THEN 'x' || s2 ELSE s2 END AS base_name
    FROM base
)
SELECT file_id, folder, CAST(position AS INTEGER) AS position, raw,
       CASE WHEN row_number() OVER (PARTITION BY file_id, base_name ORDER BY position) >= 2
            THEN base_name || '_' || row_number() OVER (PARTITION BY file_id, base_name ORDER BY position)
            ELSE base_name END AS clean
FROM named
