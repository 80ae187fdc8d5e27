-- First and last reading time of the whole sensor table.
SELECT min(date_time_hst) AS first, max(date_time_hst) AS last FROM sensor_data
