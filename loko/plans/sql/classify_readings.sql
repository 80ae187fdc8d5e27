-- Oxygen and pH readings with their class.
SELECT date_time_hst, site, site_specific, variable, value,
       CASE WHEN variable = 'oxygen' THEN
                CASE WHEN value < 2 THEN 'hypoxic' WHEN value > 5 THEN 'healthy' ELSE 'intermediate' END
            ELSE CASE WHEN value < 7 THEN 'below' WHEN value = 7 THEN 'at' ELSE 'above' END
       END AS class
FROM sensor_data WHERE variable IN ('oxygen', 'pH')
