-- Per list entry: valid readings inside its window, first and last, and readings outside.
SELECT d.priority, d.deployment_id,
       count(r.line_no) FILTER (WHERE r.date_time_hst BETWEEN d.start_ts AND d.end_ts AND r.value IS NOT NULL AND NOT isnan(r.value)) AS n_in,
       min(r.date_time_hst) FILTER (WHERE r.date_time_hst BETWEEN d.start_ts AND d.end_ts AND r.value IS NOT NULL AND NOT isnan(r.value)) AS first_in,
       max(r.date_time_hst) FILTER (WHERE r.date_time_hst BETWEEN d.start_ts AND d.end_ts AND r.value IS NOT NULL AND NOT isnan(r.value)) AS last_in,
       count(r.line_no) FILTER (WHERE r.date_time_hst IS NOT NULL AND NOT coalesce(r.date_time_hst BETWEEN d.start_ts AND d.end_ts, false)) AS n_out
FROM deployments d LEFT JOIN logger_readings r ON r.deployment_id = d.deployment_id
GROUP BY d.priority, d.deployment_id
