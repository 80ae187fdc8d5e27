-- Label times at fractions 0.1, 0.25 and 0.29 of each series' span.
WITH ext AS (
    SELECT site, site_specific, variable, min(date_time_hst) AS first,
           date_diff('second', min(date_time_hst), max(date_time_hst)) AS span
    FROM sensor_data GROUP BY site, site_specific, variable
)
SELECT site, site_specific, variable, f,
       first + to_seconds(CAST(floor(f * CAST(span AS DOUBLE)) AS BIGINT)) AS t
FROM ext, (SELECT CAST(x AS DOUBLE) AS f FROM (VALUES (0.1), (0.25), (0.29)) v(x))
