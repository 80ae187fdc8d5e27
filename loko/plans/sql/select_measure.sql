-- Measure value of every data line of resolved measure exports.
SELECT file_id, line_no, variable, site, site_specific, value FROM measure_lines
