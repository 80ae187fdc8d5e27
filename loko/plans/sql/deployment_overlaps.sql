-- Pairs of deployments whose stacked readings claim common keys.
WITH p AS (
    SELECT DISTINCT date_time_hst, site, site_specific, variable, deployment_id
    FROM union_deployments WHERE value IS NOT NULL AND NOT isnan(value)
)
SELECT a.deployment_id AS deployment_a, b.deployment_id AS deployment_b, count(*) AS n_shared,
       min(a.date_time_hst) AS first_shared, max(a.date_time_hst) AS last_shared
FROM p a JOIN p b
  ON a.date_time_hst = b.date_time_hst AND a.site IS NOT DISTINCT FROM b.site
 AND a.site_specific IS NOT DISTINCT FROM b.site_specific AND a.variable = b.variable
 AND a.deployment_id COLLATE C < b.deployment_id COLLATE C
GROUP BY a.deployment_id, b.deployment_id
