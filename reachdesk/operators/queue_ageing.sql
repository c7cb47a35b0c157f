-- Unbroken stays of accounts in the queues, with the buckets in the order they were entered.
WITH RECURSIVE days AS (
  SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS n FROM (SELECT DISTINCT batch_date FROM queue_snapshot)
),
held AS (
  SELECT DISTINCT account_id, sheet, batch_date, n FROM queue_snapshot JOIN days USING (batch_date)
  WHERE account_id IS NOT NULL AND account_id <> ''
),
stays AS (
  SELECT DISTINCT account_id, n AS first_day, n AS last_day FROM held a
  WHERE NOT EXISTS (SELECT 1 FROM held b WHERE b.account_id = a.account_id AND b.n = a.n - 1)
  UNION ALL
  SELECT account_id, first_day, last_day + 1 FROM stays s
  WHERE EXISTS (SELECT 1 FROM held b WHERE b.account_id = s.account_id AND b.n = s.last_day + 1)
),
whole AS (SELECT account_id, first_day, max(last_day) AS last_day FROM stays GROUP BY account_id, first_day),
entries AS (
  SELECT w.*, h.n, h.sheet FROM whole w
  JOIN held h ON h.account_id = w.account_id AND h.n BETWEEN w.first_day AND w.last_day
  WHERE h.n = w.first_day
     OR NOT EXISTS (SELECT 1 FROM held b WHERE b.account_id = h.account_id AND b.n = h.n - 1 AND b.sheet = h.sheet)
)
SELECT account_id, f.batch_date AS first_date, l.batch_date AS last_date,
       CAST(last_day - first_day + 1 AS INTEGER) AS business_days,
       last_day = (SELECT max(n) FROM days) AS still_queued,
       string_agg(sheet, ' > ' ORDER BY e.n, sheet) AS bucket_path
FROM entries e JOIN days f ON f.n = first_day JOIN days l ON l.n = last_day
GROUP BY account_id, f.batch_date, l.batch_date, first_day, last_day
