-- Calls whose account is in no queue that business day.
SELECT source_file, row_pos, batch_date, account_id, agent
FROM (SELECT DISTINCT * FROM call_log) c
WHERE NOT EXISTS (SELECT 1 FROM queue_snapshot q
                  WHERE q.batch_date = c.batch_date AND q.account_id = c.account_id AND q.account_id <> '')
