-- Kaimalu temperature without the Channel and General locations.
SELECT * FROM sensor_data
WHERE site = 'Kaimalu' AND variable = 'temperature'
  AND (site_specific IS NULL OR site_specific NOT IN ('Channel', 'General'))
