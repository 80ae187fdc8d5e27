-- The whole hours by which each logger's daily profile fits that of the others best.
WITH p AS (
    SELECT DISTINCT deployment_id, line_no, date_time_hst, site, site_specific, variable, value FROM union_deployments
    WHERE site IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
),
own AS (
    SELECT deployment_id, site, variable, hour(date_time_hst) AS h, avg(value) AS v FROM p GROUP BY ALL
),
ids AS (SELECT DISTINCT deployment_id, site, variable FROM p),
others AS (
    SELECT i.deployment_id, i.site, i.variable, hour(p.date_time_hst) AS h, avg(p.value) AS v
    FROM ids i JOIN p ON i.site = p.site AND i.variable = p.variable AND i.deployment_id <> p.deployment_id
    GROUP BY ALL
),
fits AS (
    SELECT o.deployment_id, o.site, o.variable, s.s, corr(o.v, r.v) AS fit
    FROM (SELECT unnest(range(-11, 13)) AS s) s, others r
    JOIN own o ON o.deployment_id = r.deployment_id AND o.site = r.site AND o.variable = r.variable
    WHERE o.h = (r.h + s.s + 24) % 24
    GROUP BY ALL
    HAVING count(*) = 24 AND max(o.v) - min(o.v) >= 1e-9 AND max(r.v) - min(r.v) >= 1e-9
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY deployment_id, site, variable ORDER BY abs(s), -s) AS place
    FROM (SELECT *, max(fit) OVER (PARTITION BY deployment_id, site, variable) AS highest FROM fits)
    WHERE fit >= highest - 1e-9
)
SELECT i.deployment_id, i.site, i.variable, CAST(b.s AS INT) AS shift_hours, b.fit AS correlation, z.fit AS correlation_unshifted
FROM ids i
LEFT JOIN best b ON i.deployment_id = b.deployment_id AND i.site = b.site AND i.variable = b.variable AND b.place = 1
LEFT JOIN fits z ON i.deployment_id = z.deployment_id AND i.site = z.site AND i.variable = z.variable AND z.s = 0
