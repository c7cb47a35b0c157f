-- Call rows from call-log workbook cells below their header row.
WITH c AS (SELECT * FROM sheet_cells WHERE col_idx IS NOT NULL AND sheet_idx = 0 AND starts_with(regexp_extract(path, '[^/]*$'), 'contacts_')),
w AS (SELECT path, sheet, count(DISTINCT col_idx) AS width FROM c GROUP BY path, sheet),
n AS (SELECT path, sheet, row_idx, count(DISTINCT col_idx) AS filled FROM c GROUP BY path, sheet, row_idx),
hr AS (SELECT n.path, n.sheet, min(n.row_idx) AS header_row
       FROM n JOIN w ON n.path = w.path AND n.sheet = w.sheet
       WHERE n.filled = w.width GROUP BY n.path, n.sheet),
hc AS (SELECT c.path, c.sheet, hr.header_row, c.col_idx, c.value AS header
       FROM c JOIN hr ON c.path = hr.path AND c.sheet = hr.sheet AND c.row_idx = hr.header_row),
ok AS (SELECT path, sheet FROM hc
       WHERE header IN ('Acct Id Acc', 'Created By Qcc', 'Call Action Type Qcc', 'Call Result Type Qcc')
       GROUP BY path, sheet HAVING count(DISTINCT header) = 4),
col AS (SELECT path, sheet, header, min(col_idx) AS col_idx FROM hc GROUP BY path, sheet, header),
body AS (SELECT c.path, c.sheet, c.row_idx, c.col_idx, c.value
         FROM c JOIN hr ON c.path = hr.path AND c.sheet = hr.sheet
         WHERE c.row_idx > hr.header_row AND (c.path, c.sheet) IN (SELECT (path, sheet) FROM ok)),
r AS (SELECT b.path, b.row_idx,
             max(CASE WHEN col.header = 'Acct Id Acc' THEN b.value END) AS acct,
             max(CASE WHEN col.header = 'Call Start Qcc' THEN b.value END) AS ts,
             max(CASE WHEN col.header = 'Created By Qcc' THEN b.value END) AS agent,
             max(CASE WHEN col.header = 'Call Action Type Qcc' THEN b.value END) AS action_code,
             max(CASE WHEN col.header = 'Call Result Type Qcc' THEN b.value END) AS result_code
      FROM body b LEFT JOIN col ON b.path = col.path AND b.sheet = col.sheet AND b.col_idx = col.col_idx
      GROUP BY b.path, b.row_idx)
SELECT path, row_idx, CASE WHEN regexp_full_match(acct, '[0-9]+\.0') THEN regexp_extract(acct, '^([0-9]+)\.0$', 1) ELSE acct END AS account_id,
       CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(ts, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(ts, '%m/%d/%Y %H:%M') END AS call_ts,
       agent, action_code, result_code
FROM r
