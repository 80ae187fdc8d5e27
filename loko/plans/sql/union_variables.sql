-- Wide table: the value under the column named by its variable.
SELECT date_time_hst, site, site_specific, priority, line_no,
       CASE WHEN variable = 'oxygen' THEN value END AS oxygen,
       CASE WHEN variable = 'pH' THEN value END AS pH,
       CASE WHEN variable = 'temperature' THEN value END AS temperature
FROM union_deployments
