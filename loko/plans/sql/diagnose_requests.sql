-- Why each request's series would be empty.
WITH ext AS (
    SELECT site, site_specific, variable, min(date_time_hst) AS first, max(date_time_hst) AS last
    FROM sensor_data GROUP BY ALL
),
counted AS (
    SELECT q.request_id, count(s.value) AS n
    FROM resolved_requests q
    LEFT JOIN sensor_data s
      ON s.site = q.r_site AND s.site_specific = q.r_site_specific AND s.variable = q.r_variable
     AND s.date_time_hst BETWEEN q.lo AND q.hi
    GROUP BY q.request_id
),
reasons AS (
    SELECT q.request_id, q.r_site AS site, q.r_site_specific AS site_specific, q.r_variable AS variable,
           CASE WHEN q.r_site IS NULL OR q.r_site_specific IS NULL OR q.r_variable IS NULL THEN 'unknown_name'
                WHEN q.hi IS NULL OR q.hi < q.lo THEN 'bad_range'
                WHEN e.first IS NULL THEN 'no_series'
                WHEN q.hi < e.first OR q.lo > e.last THEN 'out_of_range'
                WHEN c.n = 0 THEN 'gap'
                ELSE 'ok' END AS reason,
           c.n
    FROM resolved_requests q
    LEFT JOIN ext e ON e.site = q.r_site AND e.site_specific = q.r_site_specific AND e.variable = q.r_variable
    JOIN counted c USING (request_id)
)
SELECT request_id, site, site_specific, variable, reason, CASE WHEN reason = 'ok' THEN n ELSE 0 END AS n
FROM reasons
