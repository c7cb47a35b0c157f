-- Both inputs pseudonymised with one numbering, unioned with a source tag.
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
SELECT 'queue' AS source, q.source_file, q.sheet, q.row_pos, q.batch_date, acct.pseudonym AS account_id,
       staff.pseudonym AS staff, q.days_delinquent, q.snapshot_date, q.balance_due, q.last_payment_date,
       CAST(NULL AS TIMESTAMP) AS loaded_at, CAST(NULL AS TIMESTAMP) AS call_ts, CAST(NULL AS VARCHAR) AS action_code,
       CAST(NULL AS VARCHAR) AS result_code, CAST(NULL AS INTEGER) AS duration_s
FROM q LEFT JOIN acct ON q.account_id = acct.account_id LEFT JOIN staff ON q.associate = staff.name
UNION ALL
SELECT 'calls', c.source_file, NULL, c.row_pos, c.batch_date, acct.pseudonym, staff.pseudonym,
       NULL, NULL, NULL, NULL, c.loaded_at, c.call_ts, c.action_code, c.result_code, c.duration_s
FROM c LEFT JOIN acct ON c.account_id = acct.account_id LEFT JOIN staff ON c.agent = staff.name
