-- Days from a deployment's end (Hawaii time, UTC-10) to its export's arrival.
WITH ended AS (
    SELECT deployment_id, max(end_ts) AS ended FROM deployments WHERE end_ts IS NOT NULL GROUP BY deployment_id
)
SELECT f.file_id, e.deployment_id,
       (epoch_us(f.received_at) - epoch_us(e.ended + INTERVAL 10 HOUR)) / 86400e6 AS lag_days,
       (epoch_us(f.received_at) - epoch_us(e.ended + INTERVAL 10 HOUR)) / 86400e6 > 90 AS late
FROM export_files f JOIN ended e ON e.deployment_id = lower(split_part(f.file_name, '.', 1))
