-- Queue rows carrying an account number.
SELECT * FROM queue_snapshot WHERE account_id IS NOT NULL AND account_id <> ''
