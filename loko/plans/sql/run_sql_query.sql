-- Hypoxic oxygen readings per site, as a user would ask in SQL.
SELECT site, COUNT(*) AS n FROM sensor_data
WHERE site_specific = 'General' AND variable = 'oxygen' AND value < 2.0 GROUP BY site
