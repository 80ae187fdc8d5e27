-- First and last time, span and count per series.
SELECT site, site_specific, variable, min(date_time_hst) AS first, max(date_time_hst) AS last,
       date_diff('second', min(date_time_hst), max(date_time_hst)) AS span_seconds, count(*) AS n
FROM sensor_data GROUP BY site, site_specific, variable
