-- Lines of the CSV tables per variable and of the wide master table.
WITH s AS (
    SELECT date_time_hst, site, site_specific, variable, CASE WHEN NOT isnan(value) THEN value END AS value
    FROM union_deployments
)
SELECT 'oxygen_joined' AS file, date_time_hst, site, NULL AS site_specific,
       value AS oxygen, NULL::DOUBLE AS "pH", NULL::DOUBLE AS temperature
FROM s WHERE variable = 'oxygen'
UNION ALL
SELECT 'pH_joined', date_time_hst, site, NULL, NULL, value, NULL FROM s WHERE variable = 'pH'
UNION ALL
SELECT 'temp_joined', date_time_hst, site, site_specific, NULL, NULL, value FROM s WHERE variable = 'temperature'
UNION ALL
SELECT 'master_data', date_time_hst, site, site_specific,
       CASE variable WHEN 'oxygen' THEN value END, CASE variable WHEN 'pH' THEN value END,
       CASE variable WHEN 'temperature' THEN value END
FROM s WHERE variable IN ('oxygen', 'pH', 'temperature')
