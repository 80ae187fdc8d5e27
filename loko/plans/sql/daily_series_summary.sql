-- Daily count, minimum, mean and maximum per series.
SELECT site, site_specific, variable, CAST(date_time_hst AS DATE) AS day, count(*) AS n,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM sensor_data GROUP BY site, site_specific, variable, CAST(date_time_hst AS DATE)
