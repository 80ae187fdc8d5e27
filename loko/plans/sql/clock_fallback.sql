-- Per resolved measure export: lines failing its own clock style and whether the other style filled in.
SELECT r.file_id, coalesce(max(p.twelve_hour), false) AS twelve_hour, count(p.line_no) AS n_lines,
       coalesce(max(p.n_failed), 0) AS n_failed, coalesce(bool_or(p.fallback), false) AS fallback,
       count(p.line_no) FILTER (WHERE p.date_time_hst IS NULL) AS n_unparsed
FROM resolved_columns r LEFT JOIN parsed_lines p USING (file_id)
WHERE r.error IS NULL GROUP BY r.file_id
