-- Winning stacked row per key, before the location is filled.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY date_time_hst, site, site_specific, variable ORDER BY priority, line_no) AS rn
    FROM union_deployments
    WHERE value IS NOT NULL AND NOT isnan(value)
)
SELECT date_time_hst, site, site_specific, variable, value, deployment_id, priority, line_no
FROM ranked WHERE rn = 1
