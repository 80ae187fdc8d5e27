-- Snake_case names of every header cell.
SELECT file_id, position, raw, clean FROM header_cells
