-- Accounts called at least twice on a business day.
SELECT batch_date, account_id, count(*) AS calls,
       count(DISTINCT nullif(agent, '')) AS agents,
       count(CASE WHEN (substring(coalesce(result_code, ''), 1, 2) = 'PP') THEN 1 END) AS promises,
       EXISTS (SELECT 1 FROM queue_snapshot q WHERE q.batch_date = c.batch_date AND q.account_id = c.account_id) AS queued
FROM (SELECT DISTINCT * FROM call_log) c
WHERE account_id IS NOT NULL AND account_id <> ''
GROUP BY batch_date, account_id
HAVING count(*) >= 2
