-- Rows per (variable, site) partition of the store.
SELECT variable, site, count(*) AS n FROM sensor_data GROUP BY variable, site
