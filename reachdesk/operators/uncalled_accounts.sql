-- Queued accounts no call reached that business day, per bucket.
SELECT batch_date, sheet AS bucket, account_id, max(days_delinquent) AS days_delinquent
FROM queue_snapshot q
WHERE account_id IS NOT NULL AND account_id <> ''
  AND NOT EXISTS (SELECT 1 FROM call_log c WHERE c.batch_date = q.batch_date AND c.account_id = q.account_id)
GROUP BY batch_date, sheet, account_id
