-- Maximal runs of consecutive oxygen readings below 2 mg/L per series.
WITH flagged AS (
    SELECT site, site_specific, date_time_hst, value, value < 2 AS low,
           row_number() OVER (PARTITION BY site, site_specific ORDER BY date_time_hst)
         - row_number() OVER (PARTITION BY site, site_specific, value < 2 ORDER BY date_time_hst) AS grp
    FROM sensor_data WHERE variable = 'oxygen'
)
SELECT site, site_specific, min(date_time_hst) AS start, max(date_time_hst) AS "end",
       count(*) AS n_readings, min(value) AS min_value
FROM flagged WHERE low
GROUP BY site, site_specific, grp
