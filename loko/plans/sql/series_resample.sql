-- Every series averaged over 30-minute steps from its first to its last reading, empty steps included.
WITH b AS (
    SELECT site, site_specific, variable, CAST(floor(epoch(date_time_hst) / 1800) AS BIGINT) AS k, value
    FROM sensor_data
),
agg AS (SELECT site, site_specific, variable, k, count(*) AS n, avg(value) AS mean_value FROM b GROUP BY ALL),
ext AS (SELECT site, site_specific, variable, min(k) AS lo, max(k) AS hi FROM b GROUP BY ALL),
steps AS (SELECT site, site_specific, variable, unnest(range(lo, hi + 1)) AS k FROM ext)
SELECT s.site, s.site_specific, s.variable, make_timestamp(s.k * 1800 * 1000000) AS step_start,
       coalesce(a.n, 0) AS n, a.mean_value
FROM steps s
LEFT JOIN agg a
  ON a.site IS NOT DISTINCT FROM s.site AND a.site_specific IS NOT DISTINCT FROM s.site_specific
 AND a.variable IS NOT DISTINCT FROM s.variable AND a.k = s.k
