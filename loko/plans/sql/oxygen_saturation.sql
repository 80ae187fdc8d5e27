-- Oxygen as percent of saturation at the pond's water temperature nearest in time.
WITH water AS (
    SELECT site, date_time_hst AS at, avg(value) AS celsius FROM sensor_data
    WHERE site IS NOT NULL AND variable = 'temperature' AND value BETWEEN 0 AND 40
    GROUP BY ALL
),
near AS (
    SELECT o.*, CASE
        WHEN o.date_time_hst - b.at <= INTERVAL 1 HOUR
             AND (a.at IS NULL OR o.date_time_hst - b.at <= a.at - o.date_time_hst) THEN b.celsius
        WHEN a.at - o.date_time_hst <= INTERVAL 1 HOUR THEN a.celsius
    END AS water_temperature
    FROM (SELECT * FROM sensor_data WHERE site IS NOT NULL AND variable = 'oxygen') o
    ASOF LEFT JOIN water b ON o.site = b.site AND o.date_time_hst >= b.at
    ASOF LEFT JOIN water a ON o.site = a.site AND o.date_time_hst <= a.at
)
SELECT date_time_hst, site, site_specific, value, water_temperature,
       100 * value / exp(-139.34411 + 1.575701e5 / k - 6.642308e7 / k ** 2 + 1.2438e10 / k ** 3 - 8.621949e11 / k ** 4) AS saturation_pct
FROM (SELECT *, water_temperature + 273.15 AS k FROM near)
