-- Trimmed, stacked readings of the raw_temperature exports.
SELECT r.deployment_id, r.line_no, r.date_time_hst, r.site, r.site_specific, r.variable, r.value, d.priority
FROM parsed_lines r
JOIN export_facts f ON f.file_id = r.file_id AND f.folder = 'raw_temperature'
JOIN deployments d
  ON r.deployment_id = d.deployment_id AND d.include
 AND r.date_time_hst >= d.start_ts AND r.date_time_hst <= d.end_ts
