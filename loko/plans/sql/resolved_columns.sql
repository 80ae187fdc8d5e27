-- Per measure export: positions of the date, time and measure columns, or why they do not resolve.
WITH usable AS (
    SELECT * FROM header_cells
    WHERE folder IN ('raw_temperature', 'raw_pH', 'raw_oxygen')
      AND NOT (folder IN ('raw_oxygen', 'raw_pH') AND contains(lower(clean), 'temp'))
),
per_file AS (
    SELECT file_id,
           count(*) FILTER (WHERE contains(clean, 'date')) AS n_date,
           min(position) FILTER (WHERE contains(clean, 'date')) AS date_pos,
           min(position) FILTER (WHERE clean = 'time') AS time_pos,
           count(*) FILTER (WHERE contains(clean, CASE folder WHEN 'raw_oxygen' THEN 'do' WHEN 'raw_pH' THEN 'p_h' ELSE 'temp' END)) AS n_measure,
           min(position) FILTER (WHERE contains(clean, CASE folder WHEN 'raw_oxygen' THEN 'do' WHEN 'raw_pH' THEN 'p_h' ELSE 'temp' END)) AS measure_pos
    FROM usable GROUP BY file_id
),
checked AS (
    SELECT f.file_id, p.date_pos, p.time_pos, p.measure_pos,
           CASE WHEN coalesce(p.n_date, 0) = 0 THEN 'no date column'
                WHEN p.n_date > 1 THEN 'several date columns'
                WHEN coalesce(p.n_measure, 0) = 0 THEN 'no measure column'
                WHEN p.n_measure > 1 THEN 'several measure columns' END AS error
    FROM export_facts f LEFT JOIN per_file p USING (file_id)
    WHERE f.kind IS NOT NULL AND f.folder IN ('raw_temperature', 'raw_pH', 'raw_oxygen')
)
SELECT file_id,
       CAST(CASE WHEN error IS NULL THEN date_pos END AS INTEGER) AS date_pos,
       CAST(CASE WHEN error IS NULL THEN time_pos END AS INTEGER) AS time_pos,
       CAST(CASE WHEN error IS NULL THEN measure_pos END AS INTEGER) AS measure_pos,
       error
FROM checked
