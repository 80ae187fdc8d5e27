-- Nearest sensor of the point's site within the sensor's radius.
WITH cand AS (
    SELECT p.point_id, s.site_specific, sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)) AS distance, s.radius
    FROM points p JOIN sensors s ON s.site = p.site
    WHERE p.x IS NOT NULL AND p.y IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY distance, site_specific COLLATE C) AS rn
    FROM cand WHERE distance <= radius
)
SELECT p.point_id, r.site_specific, r.distance
FROM points p LEFT JOIN ranked r ON r.point_id = p.point_id AND r.rn = 1
