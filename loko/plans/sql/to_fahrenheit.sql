-- Temperature readings in degrees Fahrenheit.
SELECT date_time_hst, site, site_specific, value * 9 / 5 + 32 AS value_f
FROM sensor_data WHERE variable = 'temperature'
