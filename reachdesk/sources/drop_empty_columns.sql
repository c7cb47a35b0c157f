-- Columns holding at least one cell, with their cell count.
SELECT path, sheet, col_idx, count(*) AS cells
FROM sheet_cells WHERE col_idx IS NOT NULL
GROUP BY path, sheet, col_idx
