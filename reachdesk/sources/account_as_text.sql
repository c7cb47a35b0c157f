-- Account cells of both workbook kinds, read as text.
WITH c AS (SELECT * FROM sheet_cells WHERE col_idx IS NOT NULL AND sheet_idx = 0 AND starts_with(regexp_extract(path, '[^/]*$'), 'contacts_')),
w AS (SELECT path, sheet, count(DISTINCT col_idx) AS width FROM c GROUP BY path, sheet),
n AS (SELECT path, sheet, row_idx, count(DISTINCT col_idx) AS filled FROM c GROUP BY path, sheet, row_idx),
hr AS (SELECT n.path, n.sheet, min(n.row_idx) AS header_row
       FROM n JOIN w ON n.path = w.path AND n.sheet = w.sheet
       WHERE n.filled = w.width GROUP BY n.path, n.sheet),
hc AS (SELECT c.path, c.sheet, hr.header_row, c.col_idx, c.value AS header
       FROM c JOIN hr ON c.path = hr.path AND c.sheet = hr.sheet AND c.row_idx = hr.header_row),
lay AS (
  SELECT DISTINCT path, sheet, sheet_idx,
         CASE WHEN sheet IN ('GC-P30', 'GC-EPD') THEN 'gc' ELSE 'standard' END AS layout,
         CASE WHEN sheet IN ('GC-P30', 'GC-EPD') THEN 'Acct Id Acc' ELSE 'Acct Number' END AS account_header,
         CASE WHEN sheet IN ('GC-P30', 'GC-EPD') THEN 'Days Dlq Acf' ELSE 'Days Delinquent' END AS days_header,
         'Current Date' AS date_header,
         sheet IN ('60 Day', 'Mid GC', 'Mid In', 'EPD 31+', 'FPD 2-30', 'Can 2-30', 'Can 31+', 'GC-P30', 'GC-EPD')
           AS known_sheet
  FROM sheet_cells WHERE starts_with(regexp_extract(path, '[^/]*$'), 'queues_')
),
cacc AS (SELECT path, sheet, header_row, min(col_idx) AS col_idx FROM hc WHERE header = 'Acct Id Acc'
         GROUP BY path, sheet, header_row),
qh AS (SELECT path, sheet, value AS header, min(col_idx) AS col_idx
       FROM sheet_cells WHERE starts_with(regexp_extract(path, '[^/]*$'), 'queues_') AND row_idx = 0 GROUP BY path, sheet, value),
qacc AS (SELECT qh.path, qh.sheet, qh.col_idx FROM qh JOIN lay ON qh.path = lay.path AND qh.sheet = lay.sheet
         WHERE qh.header = lay.account_header),
v AS (
  SELECT c.path, c.sheet, c.row_idx, c.value FROM c
  JOIN cacc ON c.path = cacc.path AND c.sheet = cacc.sheet AND c.col_idx = cacc.col_idx
  WHERE c.row_idx > cacc.header_row
  UNION ALL
  SELECT s.path, s.sheet, s.row_idx, s.value FROM sheet_cells s
  JOIN qacc ON s.path = qacc.path AND s.sheet = qacc.sheet AND s.col_idx = qacc.col_idx
  WHERE s.row_idx >= 1
)
SELECT path, sheet, row_idx, value, CASE WHEN regexp_full_match(value, '[0-9]+\.0') THEN regexp_extract(value, '^([0-9]+)\.0$', 1) ELSE value END AS account_id FROM v WHERE value <> ''
