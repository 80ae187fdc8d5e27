-- The sensor table from parsed readings and every ingested measure export together.
WITH stacked AS (
    SELECT * FROM union_deployments
    UNION ALL
    SELECT r.deployment_id, r.line_no, r.date_time_hst, r.site, r.site_specific, r.variable, r.value, d.priority
    FROM export_readings r
    JOIN deployments d
      ON r.deployment_id = d.deployment_id AND d.include
     AND r.date_time_hst >= d.start_ts AND r.date_time_hst <= d.end_ts
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY date_time_hst, site, site_specific, variable ORDER BY priority, line_no) AS rn
    FROM stacked WHERE value IS NOT NULL AND NOT isnan(value)
)
SELECT date_time_hst, site, coalesce(site_specific, 'General') AS site_specific, variable, value
FROM ranked WHERE rn = 1
