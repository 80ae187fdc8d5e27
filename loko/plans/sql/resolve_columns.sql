-- Column resolution of every measure export.
SELECT * FROM resolved_columns
