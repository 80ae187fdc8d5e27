-- Readings of every resolved measure export, in the columns of logger_readings.
SELECT deployment_id, line_no, date_time_hst, site, site_specific, variable, value FROM parsed_lines
