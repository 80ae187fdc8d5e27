-- Kaimalu readings at its latest temperature time.
SELECT * FROM sensor_data
WHERE site = 'Kaimalu'
  AND date_time_hst = (SELECT max(date_time_hst) FROM sensor_data WHERE site = 'Kaimalu' AND variable = 'temperature')
