-- Highest value of each series and the earliest time it was reached.
WITH peaks AS (
    SELECT site, site_specific, variable, max(value) AS max_value
    FROM sensor_data GROUP BY site, site_specific, variable
)
SELECT p.site, p.site_specific, p.variable, p.max_value, min(s.date_time_hst) AS at
FROM peaks p JOIN sensor_data s
  ON s.site IS NOT DISTINCT FROM p.site AND s.site_specific IS NOT DISTINCT FROM p.site_specific
 AND s.variable IS NOT DISTINCT FROM p.variable AND s.value = p.max_value
GROUP BY p.site, p.site_specific, p.variable, p.max_value
