-- Readings inside any window of their deployment, included or not; each kept row once.
SELECT r.*
FROM logger_readings r
WHERE EXISTS (
    SELECT 1 FROM deployments d
    WHERE d.deployment_id = r.deployment_id
      AND r.date_time_hst >= d.start_ts AND r.date_time_hst <= d.end_ts)
