-- Readings with a missing location set to General.
SELECT deployment_id, line_no, date_time_hst, site, coalesce(site_specific, 'General') AS site_specific, variable, value
FROM logger_readings
