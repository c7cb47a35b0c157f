-- The first later business day on which a promise was paid or its account had left the queues.
WITH days AS (
  SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS n FROM (SELECT DISTINCT batch_date FROM queue_snapshot)
),
held AS (
  SELECT batch_date, account_id, max(last_payment_date) AS payment FROM queue_snapshot
  WHERE account_id IS NOT NULL AND account_id <> '' GROUP BY batch_date, account_id
),
promises AS (
  SELECT c.batch_date, c.account_id, count(*) AS promises
  FROM (SELECT DISTINCT source_file, row_pos, batch_date, account_id, result_code FROM call_log) c
  JOIN held h ON h.batch_date = c.batch_date AND h.account_id = c.account_id
  WHERE starts_with(coalesce(result_code, ''), 'PP')
  GROUP BY c.batch_date, c.account_id
),
later AS (
  SELECT p.batch_date, p.account_id, d.batch_date AS day, h.account_id IS NULL AS gone,
         row_number() OVER (PARTITION BY p.batch_date, p.account_id ORDER BY d.batch_date) AS place
  FROM promises p JOIN days d ON d.batch_date > p.batch_date
  LEFT JOIN held h ON h.batch_date = d.batch_date AND h.account_id = p.account_id
  WHERE h.account_id IS NULL OR h.payment >= p.batch_date
)
SELECT p.batch_date, p.account_id, promises,
       CASE WHEN day IS NULL THEN 'open' WHEN gone THEN 'left' ELSE 'paid' END AS outcome,
       day AS outcome_date, CAST(e.n - b.n AS INTEGER) AS business_days
FROM promises p JOIN days b ON b.batch_date = p.batch_date
LEFT JOIN later l ON l.batch_date = p.batch_date AND l.account_id = p.account_id AND place = 1
LEFT JOIN days e ON e.batch_date = day
