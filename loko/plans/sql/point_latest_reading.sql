-- Each point's sensor and that sensor's latest temperature reading.
WITH cand AS (
    SELECT p.point_id, p.site, s.site_specific,
           sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)) AS distance, s.radius
    FROM points p JOIN sensors s ON s.site = p.site
    WHERE p.x IS NOT NULL AND p.y IS NOT NULL
),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY distance, site_specific COLLATE C) AS rn
        FROM cand WHERE distance <= radius) WHERE rn = 1
),
latest AS (
    SELECT site, site_specific, max(date_time_hst) AS at, arg_max(value, date_time_hst) AS value
    FROM sensor_data WHERE variable = 'temperature' GROUP BY site, site_specific
)
SELECT p.point_id, c.site_specific, l.at, l.value
FROM points p
LEFT JOIN chosen c ON c.point_id = p.point_id
LEFT JOIN latest l ON l.site = c.site AND l.site_specific = c.site_specific
