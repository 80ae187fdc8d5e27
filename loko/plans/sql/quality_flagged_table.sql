-- Every reading of the sensor table with the first quality flag that applies.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY date_time_hst, site, site_specific, variable ORDER BY priority, line_no) AS rn
    FROM union_deployments WHERE value IS NOT NULL AND NOT isnan(value)
),
near AS (
    SELECT date_time_hst AS t, site, site_specific, variable, value,
           lag(value) OVER w AS before, lag(date_time_hst) OVER w AS before_at,
           lead(value) OVER w AS after, lead(date_time_hst) OVER w AS after_at,
           CASE variable WHEN 'temperature' THEN 3.0 WHEN 'oxygen' THEN 3.0 WHEN 'pH' THEN 1.0 END::DOUBLE + 1e-9 AS most
    FROM ranked WHERE rn = 1
    WINDOW w AS (PARTITION BY site, site_specific, variable ORDER BY date_time_hst)
),
runs AS (
    SELECT *, count(*) FILTER (before IS NULL OR before <> value) OVER (
        PARTITION BY site, site_specific, variable ORDER BY t) AS run
    FROM near
),
sized AS (
    SELECT *, count(*) OVER r AS n, max(t) OVER r - min(t) OVER r AS span
    FROM runs WINDOW r AS (PARTITION BY site, site_specific, variable, run)
)
SELECT s.t AS date_time_hst, s.site, coalesce(s.site_specific, 'General') AS site_specific, s.variable, s.value,
       CASE WHEN s.value < l.lo OR s.value > l.hi THEN 'range'
            WHEN t - before_at <= INTERVAL 3 HOUR AND after_at - t <= INTERVAL 3 HOUR
                 AND (least(s.value - before, s.value - after) > most OR greatest(s.value - before, s.value - after) < -most) THEN 'spike'
            WHEN n >= 12 AND span >= INTERVAL 24 HOUR THEN 'stuck'
            ELSE 'good' END AS flag
FROM sized s LEFT JOIN limits l ON s.site = l.site AND s.variable = l.variable
