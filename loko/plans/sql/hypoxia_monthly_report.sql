-- Monthly oxygen counts per site.
SELECT site, CAST(date_trunc('month', date_time_hst) AS DATE) AS month, count(*) AS n,
       count(*) FILTER (WHERE value < 2) AS n_hypoxic, count(*) FILTER (WHERE value > 5) AS n_healthy,
       100.0::DOUBLE * count(*) FILTER (WHERE value < 2) / count(*) AS pct_hypoxic
FROM sensor_data WHERE variable = 'oxygen'
GROUP BY site, CAST(date_trunc('month', date_time_hst) AS DATE)
