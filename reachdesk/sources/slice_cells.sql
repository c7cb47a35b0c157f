-- Cells from row 3 on and up to column 2, plus every sheet's marker row.
SELECT * FROM sheet_cells WHERE row_idx IS NULL OR (row_idx >= 3 AND col_idx <= 2)
