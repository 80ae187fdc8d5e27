-- Date texts of measure lines parsed by the file's voted date order and clock style.
WITH fields AS (
    SELECT file_id, line_no, date_text,
           regexp_full_match(trim(date_text), '([0-9]{1,4})[/-]([0-9]{1,4})[/-]([0-9]{1,4})\s+([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?(?:\s*([AaPp][Mm]))?') AS fits,
           regexp_extract(trim(date_text), '^([0-9]{1,4})[/-]([0-9]{1,4})[/-]([0-9]{1,4})\s+([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?(?:\s*([AaPp][Mm]))?$',
                          ['g1', 'g2', 'g3', 'hh', 'mi', 'ss', 'ap']) AS p
    FROM measure_lines
),
cands AS (
    SELECT f.file_id, f.line_no, o.ord, o.tie, s.twelve, f.fits,
           CASE o.ord WHEN 'ymd' THEN p.g1 ELSE p.g3 END AS y_txt,
           CASE o.ord WHEN 'mdy' THEN p.g1 ELSE p.g2 END AS m_txt,
           CASE o.ord WHEN 'mdy' THEN p.g2 WHEN 'dmy' THEN p.g1 ELSE p.g3 END AS d_txt,
           TRY_CAST(p.hh AS INTEGER) AS h, TRY_CAST(p.mi AS INTEGER) AS mn,
           coalesce(TRY_CAST(nullif(p.ss, '') AS INTEGER), 0) AS sc, upper(p.ap) AS ap
    FROM fields f, (VALUES ('mdy', 1), ('dmy', 2), ('ymd', 3)) o(ord, tie), (VALUES (false), (true)) s(twelve)
),
valued AS (
    SELECT *,
           CASE length(y_txt) WHEN 2 THEN CASE WHEN TRY_CAST(y_txt AS INTEGER) <= 68 THEN 2000 + TRY_CAST(y_txt AS INTEGER)
                                               ELSE 1900 + TRY_CAST(y_txt AS INTEGER) END
                              WHEN 4 THEN TRY_CAST(y_txt AS INTEGER) END AS yr,
           TRY_CAST(m_txt AS INTEGER) AS mo, TRY_CAST(d_txt AS INTEGER) AS dy
    FROM cands
),
timed AS (
    SELECT file_id, line_no, ord, tie, twelve,
           CASE WHEN fits AND mn BETWEEN 0 AND 59 AND sc BETWEEN 0 AND 59 AND mo BETWEEN 1 AND 12 AND dy BETWEEN 1 AND 31
                     AND ((NOT twelve AND ap = '' AND h BETWEEN 0 AND 23) OR (twelve AND ap <> '' AND h BETWEEN 1 AND 12))
                THEN TRY_CAST(printf('%04d-%02d-%02d', yr, mo, dy) AS DATE)
                     + make_time(CASE WHEN twelve THEN h % 12 + CASE WHEN ap = 'PM' THEN 12 ELSE 0 END ELSE h END, mn, CAST(sc AS DOUBLE))
           END AS t
    FROM valued
),
file_votes AS (
    SELECT file_id, bool_or(regexp_matches(date_text, '(?i)\b(am|pm)\b')) AS twelve_hour, count(*) AS n_lines
    FROM measure_lines GROUP BY file_id
),
counts AS (SELECT file_id, ord, tie, twelve, count(t) AS c FROM timed GROUP BY ALL),
ranked AS (SELECT file_id, ord, twelve, row_number() OVER (PARTITION BY file_id, twelve ORDER BY c DESC, tie) AS r FROM counts),
fails AS (
    SELECT file_id, twelve, count(*) FILTER (WHERE NOT has) AS n_fail
    FROM (SELECT file_id, line_no, twelve, bool_or(t IS NOT NULL) AS has FROM timed GROUP BY ALL)
    GROUP BY ALL
),
choice AS (
    SELECT t.file_id, t.line_no, t.twelve, arg_min(t.t, r.r) FILTER (WHERE t.t IS NOT NULL) AS best
    FROM timed t JOIN ranked r USING (file_id, ord, twelve)
    GROUP BY ALL
)
SELECT m.file_id, m.line_no, m.deployment_id, m.variable, m.site, m.site_specific, m.date_text, m.value,
       v.twelve_hour, v.n_lines, fo.n_fail AS n_failed, fo.n_fail * 2 > v.n_lines AS fallback,
       coalesce(own.best, CASE WHEN fo.n_fail * 2 > v.n_lines THEN oth.best END) AS date_time_hst
FROM measure_lines m
JOIN file_votes v USING (file_id)
JOIN fails fo ON fo.file_id = m.file_id AND fo.twelve = v.twelve_hour
LEFT JOIN choice own ON own.file_id = m.file_id AND own.line_no = m.line_no AND own.twelve = v.twelve_hour
LEFT JOIN choice oth ON oth.file_id = m.file_id AND oth.line_no = m.line_no AND oth.twelve = NOT v.twelve_hour
