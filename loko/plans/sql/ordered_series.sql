-- Kaimalu oxygen in time order.
SELECT row_number() OVER (ORDER BY date_time_hst) AS position, date_time_hst, value
FROM sensor_data WHERE site = 'Kaimalu' AND site_specific = 'General' AND variable = 'oxygen'
