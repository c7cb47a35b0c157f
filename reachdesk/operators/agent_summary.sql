-- Agent report in its direct form: pairs whose calling agent is an associate of
-- the same business day, counted per bucket, agent and snapshot date.
WITH q AS (
  SELECT DISTINCT source_file, sheet, row_pos, batch_date, account_id, snapshot_date,
         nullif(associate, '') AS associate
  FROM queue_snapshot
  WHERE account_id IS NOT NULL AND account_id <> ''
),
k AS (
  SELECT batch_date, account_id, agent,
         CASE WHEN regexp_matches(coalesce(action_code, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[tT]') THEN 'OB' ELSE 'IB' END AS dir,
         starts_with(coalesce(result_code, ''), 'PP') AS pp,
         CASE WHEN regexp_matches(coalesce(agent, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[gG][cC]') THEN 'GC'
              WHEN regexp_matches(coalesce(agent, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[cC][rR]') THEN 'CR'
              ELSE 'HD' END AS team
  FROM (SELECT DISTINCT source_file, row_pos, batch_date, account_id, agent, action_code, result_code
        FROM call_log)
),
p AS (
  SELECT q.batch_date, q.sheet, q.associate, q.snapshot_date, q.account_id,
         k.account_id AS rpc, k.agent, k.dir, k.pp, k.team
  FROM q LEFT JOIN k ON q.batch_date = k.batch_date AND q.account_id = k.account_id
),
r AS (SELECT DISTINCT batch_date, associate FROM q WHERE associate IS NOT NULL)
SELECT p.batch_date AS Batch_Date, sheet AS Bucket, agent AS Agent, snapshot_date AS Date,
       count(DISTINCT rpc) AS Unique_RPC,
       count(DISTINCT CASE WHEN pp THEN rpc END) AS Unique_PTP,
       count(CASE WHEN dir = 'OB' THEN rpc END) AS Outbound_RPC,
       count(CASE WHEN dir = 'OB' AND pp THEN rpc END) AS Outbound_PTP,
       count(CASE WHEN dir = 'IB' THEN rpc END) AS Inbound_RPC,
       count(CASE WHEN dir = 'IB' AND pp THEN rpc END) AS Inbound_PTP
FROM p JOIN r ON p.batch_date = r.batch_date AND p.agent = r.associate
WHERE snapshot_date IS NOT NULL
GROUP BY p.batch_date, sheet, agent, snapshot_date
