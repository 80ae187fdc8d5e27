-- Readings per series, titled.
SELECT 'Readings per series' AS title, site, site_specific, variable, COUNT(*) AS n
FROM sensor_data GROUP BY site, site_specific, variable
