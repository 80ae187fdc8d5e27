-- Mapped sensor positions.
SELECT site, site_specific, x, y, radius FROM sensors
