-- Requests with resolved names; pH and oxygen default to the General location.
SELECT c.request_id, c.site AS r_site,
       CASE WHEN c.variable IN ('pH', 'oxygen') AND (r.site_specific IS NULL OR c.site_specific = 'General')
            THEN 'General' ELSE c.site_specific END AS r_site_specific,
       c.variable AS r_variable, r.lo, r.hi
FROM canonicalize_names c JOIN requests r USING (request_id)
