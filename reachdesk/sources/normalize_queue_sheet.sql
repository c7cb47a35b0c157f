-- Canonical rows of every queue sheet that passes its header and date checks.
WITH lay AS (
  SELECT DISTINCT path, sheet, sheet_idx,
         CASE WHEN sheet IN ('GC-P30', 'GC-EPD') THEN 'gc' ELSE 'standard' END AS layout,
         CASE WHEN sheet IN ('GC-P30', 'GC-EPD') THEN 'Acct Id Acc' ELSE 'Acct Number' END AS account_header,
         CASE WHEN sheet IN ('GC-P30', 'GC-EPD') THEN 'Days Dlq Acf' ELSE 'Days Delinquent' END AS days_header,
         'Current Date' AS date_header,
         sheet IN ('60 Day', 'Mid GC', 'Mid In', 'EPD 31+', 'FPD 2-30', 'Can 2-30', 'Can 31+', 'GC-P30', 'GC-EPD')
           AS known_sheet
  FROM sheet_cells WHERE starts_with(regexp_extract(path, '[^/]*$'), 'queues_')
),
h AS (SELECT path, sheet, value AS header, min(col_idx) AS col_idx
      FROM sheet_cells WHERE starts_with(regexp_extract(path, '[^/]*$'), 'queues_') AND row_idx = 0 GROUP BY path, sheet, value),
roles AS (
  SELECT h.path, h.sheet, h.col_idx,
         CASE WHEN h.header = lay.account_header THEN 'account'
              WHEN h.header = lay.days_header THEN 'days'
              WHEN h.header = lay.date_header THEN 'date'
              WHEN h.header = 'Associate' THEN 'associate' END AS role
  FROM h JOIN lay ON h.path = lay.path AND h.sheet = lay.sheet
),
body AS (SELECT * FROM sheet_cells WHERE starts_with(regexp_extract(path, '[^/]*$'), 'queues_') AND row_idx >= 1),
r AS (
  SELECT b.path, b.sheet, b.sheet_idx, b.row_idx,
         max(CASE WHEN roles.role = 'account' THEN b.value END) AS acct,
         max(CASE WHEN roles.role = 'days' THEN b.value END) AS days,
         max(CASE WHEN roles.role = 'date' THEN b.value END) AS dt,
         max(CASE WHEN roles.role = 'associate' THEN b.value END) AS associate
  FROM body b LEFT JOIN roles ON b.path = roles.path AND b.sheet = roles.sheet AND b.col_idx = roles.col_idx
  GROUP BY b.path, b.sheet, b.sheet_idx, b.row_idx
),
found AS (SELECT path, sheet, count(DISTINCT role) AS n FROM roles WHERE role IN ('account', 'days', 'date')
          GROUP BY path, sheet),
dcol AS (SELECT path, sheet, col_idx FROM sheet_cells WHERE starts_with(regexp_extract(path, '[^/]*$'), 'queues_') AND row_idx = 0 AND value = 'Current Date'),
bad AS (
  SELECT DISTINCT s.path, s.sheet
  FROM sheet_cells s JOIN dcol ON s.path = dcol.path AND s.sheet = dcol.sheet AND s.col_idx = dcol.col_idx
  WHERE s.row_idx >= 1 AND s.value <> '' AND coalesce(
  CASE WHEN regexp_full_match(s.value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
    CAST(try_strptime(printf('%04d-%02d-%02d',
        CASE WHEN CAST(split_part(s.value, '/', 3) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
          + CAST(split_part(s.value, '/', 3) AS INTEGER),
        CAST(split_part(s.value, '/', 1) AS INTEGER), CAST(split_part(s.value, '/', 2) AS INTEGER)), '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(s.value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
    CAST(try_strptime(printf('%04d-%02d-%02d', CAST(split_part(s.value, '/', 3) AS INTEGER),
        CAST(split_part(s.value, '/', 1) AS INTEGER), CAST(split_part(s.value, '/', 2) AS INTEGER)), '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(s.value, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
    CAST(try_strptime(printf('%04d-%02d-%02d', CAST(split_part(s.value, '-', 1) AS INTEGER),
        CAST(split_part(s.value, '-', 2) AS INTEGER), CAST(split_part(s.value, '-', 3) AS INTEGER)), '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(s.value, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN
    CAST(try_strptime(printf('%04d-%02d-%02d', CAST(split_part(s.value, '-', 1) AS INTEGER),
        CAST(split_part(s.value, '-', 2) AS INTEGER), CAST(split_part(split_part(s.value, '-', 3), ' ', 1) AS INTEGER)),
        '%Y-%m-%d') AS DATE) END) IS NULL
),
failing AS (
  SELECT lay.path, lay.sheet FROM lay LEFT JOIN found ON lay.path = found.path AND lay.sheet = found.sheet
  WHERE coalesce(found.n, 0) < 3
  UNION SELECT path, sheet FROM bad
),
rows AS (
  SELECT path, sheet, sheet_idx, row_idx, CASE WHEN regexp_full_match(acct, '[0-9]+\.0') THEN regexp_extract(acct, '^([0-9]+)\.0$', 1) ELSE acct END AS account_id,
         TRY_CAST(days AS INTEGER) AS days_delinquent,
         coalesce(
  CASE WHEN regexp_full_match(dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
    CAST(try_strptime(printf('%04d-%02d-%02d',
        CASE WHEN CAST(split_part(dt, '/', 3) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
          + CAST(split_part(dt, '/', 3) AS INTEGER),
        CAST(split_part(dt, '/', 1) AS INTEGER), CAST(split_part(dt, '/', 2) AS INTEGER)), '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
    CAST(try_strptime(printf('%04d-%02d-%02d', CAST(split_part(dt, '/', 3) AS INTEGER),
        CAST(split_part(dt, '/', 1) AS INTEGER), CAST(split_part(dt, '/', 2) AS INTEGER)), '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
    CAST(try_strptime(printf('%04d-%02d-%02d', CAST(split_part(dt, '-', 1) AS INTEGER),
        CAST(split_part(dt, '-', 2) AS INTEGER), CAST(split_part(dt, '-', 3) AS INTEGER)), '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN
    CAST(try_strptime(printf('%04d-%02d-%02d', CAST(split_part(dt, '-', 1) AS INTEGER),
        CAST(split_part(dt, '-', 2) AS INTEGER), CAST(split_part(split_part(dt, '-', 3), ' ', 1) AS INTEGER)),
        '%Y-%m-%d') AS DATE) END) AS snapshot_date,
         associate, sheet AS bucket
  FROM r
)
SELECT * FROM rows WHERE (path, sheet) NOT IN (SELECT (path, sheet) FROM failing)
