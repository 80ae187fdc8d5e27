-- Kaimalu's mapped sensors with their temperature at the site's latest temperature time.
WITH ts AS (SELECT max(date_time_hst) AS t FROM sensor_data WHERE site = 'Kaimalu' AND variable = 'temperature')
SELECT m.site, m.site_specific, m.x, m.y, s.value
FROM sensors m
LEFT JOIN sensor_data s
  ON s.site = m.site AND s.site_specific = m.site_specific AND s.variable = 'temperature'
 AND s.date_time_hst = (SELECT t FROM ts)
WHERE m.site = 'Kaimalu'
