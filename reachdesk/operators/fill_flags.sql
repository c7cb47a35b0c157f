-- The full outer join with team flags of uncalled accounts set to false.
WITH q AS (
  SELECT DISTINCT source_file, sheet, sheet_idx, row_pos, batch_date, account_id, days_delinquent,
         snapshot_date, nullif(associate, '') AS associate, balance_due, last_payment_date
  FROM queue_snapshot
  WHERE account_id IS NOT NULL AND account_id <> ''
),
c AS (
  SELECT batch_date, source_file, row_pos, coalesce(account_id, '') AS account_id, coalesce(agent, '') AS agent,
         CASE WHEN starts_with(upper(regexp_replace(coalesce(action_code, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'T') THEN 'OB' ELSE 'IB' END AS direction, substring(coalesce(result_code, ''), 1, 2) AS result_prefix,
         starts_with(lower(regexp_replace(coalesce(agent, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'gc') AS is_gc, NOT starts_with(lower(regexp_replace(coalesce(agent, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'gc') AND starts_with(lower(regexp_replace(coalesce(agent, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'cr') AS is_cr, NOT (starts_with(lower(regexp_replace(coalesce(agent, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'gc') OR starts_with(lower(regexp_replace(coalesce(agent, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'cr')) AS is_hd
  FROM (SELECT DISTINCT * FROM call_log)
)
SELECT coalesce(q.batch_date, c.batch_date) AS batch_date,
       q.source_file AS queue_file, q.sheet AS queue_sheet, q.row_pos AS queue_row_pos,
       c.source_file AS call_file, c.row_pos AS call_row_pos,
       q.account_id, q.days_delinquent, q.snapshot_date, q.associate, q.sheet AS bucket,
       c.account_id AS call_account_id, c.agent, c.direction, c.result_prefix,
       coalesce(c.is_gc, false) AS is_gc, coalesce(c.is_cr, false) AS is_cr, coalesce(c.is_hd, false) AS is_hd
FROM q FULL OUTER JOIN c ON q.batch_date = c.batch_date AND q.account_id = c.account_id
