-- Hawaii wall-clock time (UTC-10) as UTC text.
SELECT date_time_hst, site, site_specific, variable,
       strftime(date_time_hst + INTERVAL 10 HOUR, '%Y-%m-%dT%H:%M:%SZ') AS date_time_utc
FROM sensor_data
