-- Readings outside the plausible limits per site and variable.
SELECT l.site, l.variable, count(*) AS n,
       count(*) FILTER (WHERE s.value < l.lo OR s.value > l.hi) AS n_outside,
       100.0::DOUBLE * count(*) FILTER (WHERE s.value < l.lo OR s.value > l.hi) / count(*) AS pct_outside
FROM (SELECT DISTINCT site, variable, lo, hi FROM limits) l
JOIN sensor_data s ON s.site = l.site AND s.variable = l.variable
GROUP BY l.site, l.variable
