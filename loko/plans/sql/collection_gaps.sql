-- Breaks of more than six hours between consecutive readings of a series.
WITH pairs AS (
    SELECT site, site_specific, variable,
           lag(date_time_hst) OVER (PARTITION BY site, site_specific, variable ORDER BY date_time_hst) AS gap_start,
           date_time_hst AS gap_end
    FROM sensor_data WHERE date_time_hst IS NOT NULL
)
SELECT site, site_specific, variable, gap_start, gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM pairs WHERE gap_start IS NOT NULL AND date_diff('second', gap_start, gap_end) > 6 * 3600
