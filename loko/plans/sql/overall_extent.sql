-- First and last time, span and count of the whole table.
SELECT min(date_time_hst) AS first, max(date_time_hst) AS last,
       date_diff('second', min(date_time_hst), max(date_time_hst)) AS span_seconds, count(*) AS n
FROM sensor_data
