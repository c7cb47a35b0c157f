-- Distinct non-empty associates per business day, over queue rows with an account.
SELECT DISTINCT batch_date, associate
FROM queue_snapshot
WHERE account_id IS NOT NULL AND account_id <> '' AND associate IS NOT NULL AND associate <> ''
