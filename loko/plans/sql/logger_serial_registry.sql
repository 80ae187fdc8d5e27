-- Serial number from title, preamble or header, checked against the file name.
WITH s AS (
    SELECT file_id,
           coalesce(nullif(regexp_extract(line1, 'Plot Title: ([0-9]+)', 1), ''),
                    nullif(regexp_extract(line1, 'Serial Number:[\t ]*([0-9]+)', 1), ''),
                    nullif(regexp_extract(CASE WHEN header_line_no = 2 THEN line2 ELSE line1 END, 'LGR S/N: ([0-9]+)', 1), '')) AS h,
           nullif(regexp_extract(split_part(file_name, '.', 1), '([0-9]+)[^0-9]*$', 1), '') AS n
    FROM export_facts WHERE line1 IS NOT NULL
)
SELECT file_id, TRY_CAST(h AS BIGINT) AS header_serial, TRY_CAST(n AS BIGINT) AS name_serial,
       coalesce(TRY_CAST(h AS BIGINT) = TRY_CAST(n AS BIGINT), false) AS matches
FROM s
