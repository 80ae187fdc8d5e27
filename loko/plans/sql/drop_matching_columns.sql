-- Names left in oxygen and pH exports after dropping water-temperature columns.
SELECT file_id, coalesce(list(clean ORDER BY position) FILTER (WHERE NOT contains(lower(clean), 'temp')), []) AS kept
FROM header_cells WHERE folder IN ('raw_oxygen', 'raw_pH')
GROUP BY file_id
