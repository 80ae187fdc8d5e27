-- Count and mean of each request's series in its closed range.
SELECT q.request_id, q.r_site AS site, q.r_site_specific AS site_specific, q.r_variable AS variable,
       count(s.value) AS n, avg(s.value) AS mean_value
FROM resolved_requests q
LEFT JOIN sensor_data s
  ON s.site = q.r_site AND s.site_specific = q.r_site_specific AND s.variable = q.r_variable
 AND q.hi IS NOT NULL AND q.hi >= q.lo AND s.date_time_hst BETWEEN q.lo AND q.hi
GROUP BY q.request_id, q.r_site, q.r_site_specific, q.r_variable
