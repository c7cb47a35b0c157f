-- Reach and promise rates per bucket and business day with the change from the previous day.
WITH q AS (
  SELECT DISTINCT batch_date, sheet, account_id FROM queue_snapshot
  WHERE account_id IS NOT NULL AND account_id <> ''
),
c AS (
  SELECT batch_date, account_id, bool_or((substring(coalesce(result_code, ''), 1, 2) = 'PP')) AS promised
  FROM call_log GROUP BY batch_date, account_id
),
d AS (
  SELECT q.sheet AS bucket, q.batch_date, count(*) AS accounts,
         count(c.account_id) AS reached,
         count(CASE WHEN c.promised THEN 1 END) AS promised
  FROM q LEFT JOIN c ON q.batch_date = c.batch_date AND q.account_id = c.account_id
  GROUP BY q.sheet, q.batch_date
)
SELECT bucket, batch_date, accounts, reached, promised,
       CAST(reached AS DOUBLE) / accounts AS reach_rate,
       CAST(promised AS DOUBLE) / accounts AS promise_rate,
       lag(CAST(reached AS DOUBLE) / accounts) OVER (PARTITION BY bucket ORDER BY batch_date) AS prev_reach_rate,
       CAST(reached AS DOUBLE) / accounts
         - lag(CAST(reached AS DOUBLE) / accounts) OVER (PARTITION BY bucket ORDER BY batch_date) AS reach_change
FROM d
