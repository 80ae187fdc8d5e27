-- Whether each resolved measure export uses a 12-hour clock.
SELECT r.file_id, coalesce(bool_or(regexp_matches(m.date_text, '(?i)\b(am|pm)\b')), false) AS twelve_hour
FROM resolved_columns r LEFT JOIN measure_lines m USING (file_id)
WHERE r.error IS NULL GROUP BY r.file_id
