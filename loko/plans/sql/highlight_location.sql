-- Kaimalu temperature with the Reedbed rows marked.
SELECT *, CAST(CASE WHEN site_specific = 'Reedbed' THEN 2 ELSE 1 END AS INTEGER) AS draw_order
FROM sensor_data WHERE site = 'Kaimalu' AND variable = 'temperature'
