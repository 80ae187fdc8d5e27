-- Readings with a real value.
SELECT * FROM logger_readings WHERE value IS NOT NULL AND NOT isnan(value)
