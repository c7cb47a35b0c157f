-- Layout and expected headers of every queue sheet, by sheet name.
WITH lay AS (
  SELECT DISTINCT path, sheet, sheet_idx,
         CASE WHEN sheet IN ('GC-P30', 'GC-EPD') THEN 'gc' ELSE 'standard' END AS layout,
         CASE WHEN sheet IN ('GC-P30', 'GC-EPD') THEN 'Acct Id Acc' ELSE 'Acct Number' END AS account_header,
         CASE WHEN sheet IN ('GC-P30', 'GC-EPD') THEN 'Days Dlq Acf' ELSE 'Days Delinquent' END AS days_header,
         'Current Date' AS date_header,
         sheet IN ('60 Day', 'Mid GC', 'Mid In', 'EPD 31+', 'FPD 2-30', 'Can 2-30', 'Can 31+', 'GC-P30', 'GC-EPD')
           AS known_sheet
  FROM sheet_cells WHERE starts_with(regexp_extract(path, '[^/]*$'), 'queues_')
)
SELECT * FROM lay
