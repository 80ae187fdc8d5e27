-- Differences between the values of overlapping deployments, by day.
WITH p AS (
    SELECT date_time_hst, site, site_specific, variable, deployment_id, arg_min(value, line_no) AS value
    FROM union_deployments WHERE value IS NOT NULL AND NOT isnan(value)
    GROUP BY ALL
)
SELECT a.deployment_id AS deployment_a, b.deployment_id AS deployment_b, a.variable,
       CAST(a.date_time_hst AS DATE) AS day, count(*) AS n_shared,
       avg(b.value - a.value) AS mean_diff, stddev_pop(b.value - a.value) AS sd_diff
FROM p a JOIN p b
  ON a.date_time_hst = b.date_time_hst AND a.site IS NOT DISTINCT FROM b.site
 AND a.site_specific IS NOT DISTINCT FROM b.site_specific AND a.variable = b.variable
 AND a.deployment_id COLLATE C < b.deployment_id COLLATE C
GROUP BY ALL
