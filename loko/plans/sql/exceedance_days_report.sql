-- Days with readings and days with any reading outside the limits, per site, variable and month.
WITH per_day AS (
    SELECT s.site, s.variable, CAST(s.date_time_hst AS DATE) AS day,
           count(*) FILTER (WHERE s.value < l.lo OR s.value > l.hi) AS n_out
    FROM sensor_data s JOIN (SELECT DISTINCT site, variable, lo, hi FROM limits) l
      ON s.site = l.site AND s.variable = l.variable
    GROUP BY ALL
)
SELECT site, variable, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days,
       count(*) FILTER (WHERE n_out > 0) AS days_outside, sum(n_out)::BIGINT AS n_outside
FROM per_day GROUP BY ALL
