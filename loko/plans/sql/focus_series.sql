-- Kaimalu temperature for the detail chart, Reedbed last.
WITH rows AS (
    SELECT date_time_hst, site_specific, value,
           CAST(CASE WHEN site_specific = 'Reedbed' THEN 2 ELSE 1 END AS INTEGER) AS draw_order
    FROM sensor_data
    WHERE site = 'Kaimalu' AND variable = 'temperature' AND site_specific IS DISTINCT FROM 'General'
)
SELECT row_number() OVER (ORDER BY draw_order, date_time_hst, site_specific) AS position,
       date_time_hst, site_specific, value, draw_order
FROM rows
