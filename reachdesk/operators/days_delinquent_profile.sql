-- Queue size and spread of days delinquent per business day and bucket.
SELECT batch_date, sheet AS bucket, count(*) AS row_count, count(DISTINCT account_id) AS accounts,
       count(CASE WHEN days_delinquent IS NULL THEN 1 END) AS null_days,
       count(CASE WHEN days_delinquent < 0 THEN 1 END) AS negative_days,
       min(days_delinquent) AS min_days, max(days_delinquent) AS max_days,
       avg(days_delinquent) AS avg_days
FROM (SELECT DISTINCT source_file, sheet, sheet_idx, row_pos, batch_date, account_id, days_delinquent,
         snapshot_date, nullif(associate, '') AS associate, balance_due, last_payment_date
  FROM queue_snapshot
  WHERE account_id IS NOT NULL AND account_id <> '')
GROUP BY batch_date, sheet
