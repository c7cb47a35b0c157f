-- 'Acct n' for every account number, n its first-seen position.
WITH q AS (
  SELECT DISTINCT * FROM queue_snapshot WHERE account_id IS NOT NULL AND account_id <> ''
),
c AS (SELECT DISTINCT * FROM call_log),
s AS (
  SELECT 0 AS part, batch_date, source_file, sheet_idx, row_pos, sheet, account_id, associate AS staff FROM q
  UNION ALL
  SELECT 1, batch_date, source_file, 0, row_pos, '', account_id, agent FROM c
),
p AS (
  SELECT *, row_number() OVER (ORDER BY part, batch_date, source_file, sheet_idx, row_pos, sheet) - 1 AS position
  FROM s
),
o AS (
  SELECT 'account' AS kind, account_id AS value, min(position) AS ordinal
  FROM p WHERE account_id IS NOT NULL AND account_id <> '' GROUP BY account_id
  UNION ALL
  SELECT 'staff', staff, min(position) FROM p WHERE staff IS NOT NULL AND staff <> '' GROUP BY staff
),
acct AS (SELECT value AS account_id, 'Acct ' || CAST(ordinal AS VARCHAR) AS pseudonym FROM o WHERE kind = 'account'),
staff AS (SELECT value AS name, substring(value, 1, 2) || '-Agent ' || CAST(ordinal AS VARCHAR) AS pseudonym
          FROM o WHERE kind = 'staff')
SELECT account_id, pseudonym FROM acct
