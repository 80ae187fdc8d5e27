-- Readings from 2023-08-01 00:00 to 2023-08-31 00:00, both included.
SELECT * FROM sensor_data
WHERE date_time_hst BETWEEN TIMESTAMP '2023-08-01 00:00:00' AND TIMESTAMP '2023-08-31 00:00:00'
