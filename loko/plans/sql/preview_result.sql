-- Preview of the per-site summary: all rows up to ten, else the first five.
WITH summary AS (
    SELECT site, variable, avg(value) AS mean_value FROM sensor_data GROUP BY site, variable
),
numbered AS (
    SELECT row_number() OVER (ORDER BY site NULLS FIRST, variable NULLS FIRST) AS position,
           site, variable, mean_value, count(*) OVER () AS total
    FROM summary
)
SELECT position, site, variable, mean_value, total FROM numbered
WHERE total <= 10 OR position <= 5
