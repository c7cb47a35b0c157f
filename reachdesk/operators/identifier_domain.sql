-- Distinct non-empty account numbers and staff names of either input.
SELECT DISTINCT 'account' AS kind, account_id AS value FROM queue_snapshot WHERE account_id <> ''
UNION SELECT 'account', account_id FROM call_log WHERE account_id <> ''
UNION SELECT 'staff', associate FROM queue_snapshot WHERE account_id <> '' AND associate <> ''
UNION SELECT 'staff', agent FROM call_log WHERE agent <> ''
