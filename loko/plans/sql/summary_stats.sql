-- Mean, minimum, maximum and count per site and variable.
SELECT site, variable, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value, count(*) AS n
FROM sensor_data GROUP BY site, variable
