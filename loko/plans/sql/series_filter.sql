-- The Kaimalu Reedbed temperature series.
SELECT * FROM sensor_data WHERE site = 'Kaimalu' AND site_specific = 'Reedbed' AND variable = 'temperature'
