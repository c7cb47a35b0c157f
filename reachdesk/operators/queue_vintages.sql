-- Accounts by the day and bucket they were first queued in, and what became of them by each age.
WITH days AS (
  SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS n FROM (SELECT DISTINCT batch_date FROM queue_snapshot)
),
held AS (
  SELECT DISTINCT batch_date, n, account_id, sheet FROM queue_snapshot JOIN days USING (batch_date)
  WHERE account_id IS NOT NULL AND account_id <> ''
),
matched AS (
  SELECT h.account_id, h.n, bool_or(starts_with(coalesce(result_code, ''), 'PP')) AS promised
  FROM held h JOIN call_log c ON c.batch_date = h.batch_date AND c.account_id = h.account_id
  GROUP BY h.account_id, h.n
),
cohort AS (
  SELECT account_id, sheet, n AS entry FROM held h
  WHERE n = (SELECT min(n) FROM held f WHERE f.account_id = h.account_id)
)
SELECT e.batch_date AS entry_date, sheet AS bucket, CAST(d.n - entry AS INTEGER) AS age, d.batch_date AS as_of_date,
       count(*) AS accounts,
       count(*) FILTER (EXISTS (SELECT 1 FROM held h WHERE h.account_id = c.account_id AND h.n = d.n)) AS queued,
       count(*) FILTER (EXISTS (SELECT 1 FROM matched m WHERE m.account_id = c.account_id AND m.n <= d.n)) AS reached,
       count(*) FILTER (EXISTS (SELECT 1 FROM matched m WHERE m.account_id = c.account_id AND m.n <= d.n AND promised)) AS promised
FROM cohort c JOIN days e ON e.n = entry JOIN days d ON d.n >= entry
GROUP BY e.batch_date, sheet, d.n, entry, d.batch_date
