-- Missing values per series of stacked rows.
SELECT site, site_specific, variable, count(*) AS n,
       count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_missing,
       100.0::DOUBLE * count(*) FILTER (WHERE value IS NULL OR isnan(value)) / count(*) AS pct_missing
FROM union_deployments
GROUP BY site, site_specific, variable
