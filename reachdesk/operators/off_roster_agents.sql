-- Agents of matched calls who are not on that day's roster.
WITH r AS (
  SELECT DISTINCT batch_date, associate FROM queue_snapshot
  WHERE account_id IS NOT NULL AND account_id <> '' AND associate IS NOT NULL AND associate <> ''
)
SELECT batch_date, coalesce(agent, '') AS agent, count(*) AS calls
FROM (SELECT DISTINCT * FROM call_log) c
WHERE EXISTS (SELECT 1 FROM queue_snapshot q WHERE q.batch_date = c.batch_date AND q.account_id = c.account_id
              AND q.account_id <> '')
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.batch_date = c.batch_date AND r.associate = coalesce(c.agent, ''))
GROUP BY batch_date, coalesce(agent, '')
