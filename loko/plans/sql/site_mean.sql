-- Mean temperature per site, pooled over locations.
SELECT site, avg(value) AS mean_value, count(*) AS n
FROM sensor_data WHERE variable = 'temperature'
GROUP BY site
