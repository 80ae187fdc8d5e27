-- Mismatches between the deployment list, parsed readings and export files.
WITH export_ids AS (
    SELECT lower(split_part(file_name, '.', 1)) AS deployment_id FROM export_files
    WHERE folder IN ('raw_temperature', 'raw_pH', 'raw_oxygen')
),
known AS (SELECT DISTINCT deployment_id FROM logger_readings UNION SELECT deployment_id FROM export_ids),
entries AS (
    SELECT deployment_id, count(*) AS n_entries, count(*) FILTER (WHERE NOT include) AS n_excluded,
           count(*) FILTER (WHERE end_ts IS NULL OR end_ts < start_ts) AS n_bad
    FROM deployments GROUP BY deployment_id
)
SELECT deployment_id, 'no_entry' AS issue, 0::BIGINT AS n FROM known WHERE deployment_id NOT IN (SELECT deployment_id FROM entries)
UNION ALL SELECT deployment_id, 'no_file', n_entries FROM entries WHERE deployment_id NOT IN (SELECT deployment_id FROM known)
UNION ALL SELECT deployment_id, 'listed_twice', n_entries FROM entries WHERE n_entries >= 2
UNION ALL SELECT deployment_id, 'excluded', n_excluded FROM entries WHERE n_excluded > 0
UNION ALL SELECT deployment_id, 'bad_window', n_bad FROM entries WHERE n_bad > 0
UNION ALL SELECT deployment_id, 'repeated_file', count(*) FROM export_ids GROUP BY deployment_id HAVING count(*) >= 2
