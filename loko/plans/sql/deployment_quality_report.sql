-- Per parsed deployment: rows, unparsed times, missing values, rows in an included window, entries, status.
WITH per_id AS (
    SELECT deployment_id, count(*) AS n_rows, count(*) FILTER (WHERE date_time_hst IS NULL) AS n_null_time,
           count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_missing
    FROM logger_readings GROUP BY deployment_id
),
inside AS (
    SELECT r.deployment_id, count(*) AS n_in_window FROM logger_readings r
    WHERE EXISTS (SELECT 1 FROM deployments d WHERE d.include AND d.deployment_id = r.deployment_id
                  AND r.date_time_hst >= d.start_ts AND r.date_time_hst <= d.end_ts)
    GROUP BY r.deployment_id
),
entries AS (
    SELECT deployment_id, count(*) AS n_entries, count(*) FILTER (WHERE include) AS n_included
    FROM deployments GROUP BY deployment_id
)
SELECT p.deployment_id, p.n_rows, p.n_null_time, p.n_missing, coalesce(i.n_in_window, 0) AS n_in_window,
       coalesce(e.n_entries, 0) AS n_entries,
       CASE WHEN coalesce(e.n_entries, 0) = 0 THEN 'unlisted' WHEN coalesce(e.n_included, 0) = 0 THEN 'excluded' ELSE 'ok' END AS status
FROM per_id p LEFT JOIN inside i USING (deployment_id) LEFT JOIN entries e USING (deployment_id)
