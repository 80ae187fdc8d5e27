-- Mean temperature at Kaimalu Reedbed in August 2023 (closed bounds).
SELECT count(*) AS n, avg(value) AS mean_value
FROM sensor_data
WHERE site = 'Kaimalu' AND site_specific = 'Reedbed' AND variable = 'temperature'
  AND date_time_hst BETWEEN TIMESTAMP '2023-08-01 00:00:00' AND TIMESTAMP '2023-08-31 00:00:00'
