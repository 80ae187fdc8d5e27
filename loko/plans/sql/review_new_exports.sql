-- Rows that the measure exports add to the sensor table or change in it, by variable, site and month.
WITH stacked AS (
    SELECT date_time_hst, site, site_specific, variable, value, priority, line_no, true AS known FROM union_deployments
    UNION ALL
    SELECT r.date_time_hst, r.site, r.site_specific, r.variable, r.value, d.priority, r.line_no, false
    FROM export_readings r
    JOIN deployments d
      ON r.deployment_id = d.deployment_id AND d.include
     AND r.date_time_hst >= d.start_ts AND r.date_time_hst <= d.end_ts
),
keyed AS (
    SELECT date_time_hst, site, site_specific, variable,
           arg_min(value, (priority, line_no)) FILTER (known) AS before,
           arg_min(value, (priority, line_no)) AS after
    FROM stacked WHERE value IS NOT NULL AND NOT isnan(value)
    GROUP BY ALL
)
SELECT variable, site, CAST(date_trunc('month', date_time_hst) AS DATE) AS month,
       count(before) AS n_before, count(after) AS n_after,
       count(*) FILTER (before IS NULL) AS n_added,
       count(*) FILTER (before <> after) AS n_changed
FROM keyed GROUP BY ALL
