-- Each sheet's first row covering all of its non-empty columns.
WITH c AS (SELECT * FROM sheet_cells WHERE col_idx IS NOT NULL),
w AS (SELECT path, sheet, count(DISTINCT col_idx) AS width FROM c GROUP BY path, sheet),
n AS (SELECT path, sheet, row_idx, count(DISTINCT col_idx) AS filled FROM c GROUP BY path, sheet, row_idx),
hr AS (SELECT n.path, n.sheet, min(n.row_idx) AS header_row
       FROM n JOIN w ON n.path = w.path AND n.sheet = w.sheet
       WHERE n.filled = w.width GROUP BY n.path, n.sheet),
hc AS (SELECT c.path, c.sheet, hr.header_row, c.col_idx, c.value AS header
       FROM c JOIN hr ON c.path = hr.path AND c.sheet = hr.sheet AND c.row_idx = hr.header_row)
SELECT path, sheet, header_row, col_idx, header FROM hc
