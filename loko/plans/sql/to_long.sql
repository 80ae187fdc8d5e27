-- Three rows per wide row, null measures kept.
SELECT date_time_hst, site, site_specific, priority, line_no, 'oxygen' AS variable, oxygen AS value FROM union_variables
UNION ALL
SELECT date_time_hst, site, site_specific, priority, line_no, 'temperature', temperature FROM union_variables
UNION ALL
SELECT date_time_hst, site, site_specific, priority, line_no, 'pH', pH FROM union_variables
