-- The clean queue table after all merges: one row per (source_file, sheet, row_pos), values as given.
SELECT DISTINCT source_file, sheet, sheet_idx, row_pos, batch_date, account_id, days_delinquent, snapshot_date,
       associate, balance_due, last_payment_date
FROM queue_snapshot
