-- Keys claimed by more than one stacked row.
WITH p AS (SELECT * FROM union_deployments WHERE value IS NOT NULL AND NOT isnan(value))
SELECT date_time_hst, site, site_specific, variable, count(*) AS n_rows, count(DISTINCT deployment_id) AS n_deployments,
       arg_min(deployment_id, priority * 4294967296 + line_no) AS kept_deployment, max(value) - min(value) AS value_spread
FROM p GROUP BY date_time_hst, site, site_specific, variable HAVING count(*) >= 2
