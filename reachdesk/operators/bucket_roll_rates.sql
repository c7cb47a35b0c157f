-- Account moves between buckets from one business day to the next.
WITH h AS (
  SELECT DISTINCT batch_date, account_id, sheet FROM queue_snapshot
  WHERE account_id IS NOT NULL AND account_id <> ''
),
days AS (
  SELECT batch_date AS d, lead(batch_date) OVER (ORDER BY batch_date) AS n
  FROM (SELECT DISTINCT batch_date FROM queue_snapshot)
),
moves AS (
  SELECT days.d AS from_date, days.n AS to_date, a.sheet AS from_bucket, b.sheet AS to_bucket
  FROM days JOIN h a ON a.batch_date = days.d
            JOIN h b ON b.batch_date = days.n AND b.account_id = a.account_id
  UNION ALL
  SELECT days.d, days.n, a.sheet, 'exited'
  FROM days JOIN h a ON a.batch_date = days.d
  WHERE days.n IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM h b WHERE b.batch_date = days.n AND b.account_id = a.account_id)
  UNION ALL
  SELECT days.d, days.n, 'entered', b.sheet
  FROM days JOIN h b ON b.batch_date = days.n
  WHERE NOT EXISTS (SELECT 1 FROM h a WHERE a.batch_date = days.d AND a.account_id = b.account_id)
)
SELECT from_date, to_date, from_bucket, to_bucket, count(*) AS accounts
FROM moves
GROUP BY from_date, to_date, from_bucket, to_bucket
