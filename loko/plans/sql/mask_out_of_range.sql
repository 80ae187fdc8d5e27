-- Values outside their site's limits blanked out.
SELECT s.date_time_hst, s.site, s.site_specific, s.variable,
       CASE WHEN coalesce(s.value < l.lo OR s.value > l.hi, false) THEN NULL ELSE s.value END AS value,
       coalesce(s.value < l.lo OR s.value > l.hi, false) AS masked
FROM sensor_data s
LEFT JOIN (SELECT DISTINCT site, variable, lo, hi FROM limits) l ON s.site = l.site AND s.variable = l.variable
