-- Trimmed readings of included entries, one copy per entry, with its priority.
SELECT r.deployment_id, r.line_no, r.date_time_hst, r.site, r.site_specific, r.variable, r.value, d.priority
FROM logger_readings r
JOIN deployments d
  ON r.deployment_id = d.deployment_id AND d.include
 AND r.date_time_hst >= d.start_ts AND r.date_time_hst <= d.end_ts
