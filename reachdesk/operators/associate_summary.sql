-- Associate report in its direct form: pairs counted per business day, bucket,
-- assigned associate and snapshot date, whoever made the call.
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
)
SELECT batch_date AS Batch_Date, sheet AS Bucket, associate AS Associate, snapshot_date AS Date,
       count(DISTINCT account_id) AS Queue,
       count(rpc) AS Total_RPC,
       count(DISTINCT rpc) AS Unique_RPC,
       count(CASE WHEN pp THEN rpc END) AS Total_PTP,
       count(DISTINCT CASE WHEN pp THEN rpc END) AS Unique_PTP,
       CAST(count(DISTINCT rpc) AS DOUBLE) / count(DISTINCT account_id) AS U_RPC_Q,
       CAST(count(DISTINCT CASE WHEN pp THEN rpc END) AS DOUBLE) / count(DISTINCT account_id) AS U_PTP_Q,
       count(CASE WHEN dir = 'OB' THEN rpc END) AS Outbound_RPC,
       count(CASE WHEN dir = 'OB' AND pp THEN rpc END) AS Outbound_PTP,
       count(CASE WHEN dir = 'IB' THEN rpc END) AS Inbound_RPC,
       count(CASE WHEN dir = 'IB' AND pp THEN rpc END) AS Inbound_PTP,
       count(CASE WHEN team = 'HD' THEN rpc END) AS HD_RPC,
       count(CASE WHEN team = 'HD' AND pp THEN rpc END) AS HD_PTP,
       count(CASE WHEN team = 'HD' AND dir = 'OB' THEN rpc END) AS HD_OB_RPC,
       count(CASE WHEN team = 'HD' AND dir = 'OB' AND pp THEN rpc END) AS HD_OB_PTP,
       count(CASE WHEN team = 'HD' AND dir = 'IB' THEN rpc END) AS HD_IB_RPC,
       count(CASE WHEN team = 'HD' AND dir = 'IB' AND pp THEN rpc END) AS HD_IB_PTP,
       count(CASE WHEN team = 'GC' THEN rpc END) AS GC_RPC,
       count(CASE WHEN team = 'GC' AND pp THEN rpc END) AS GC_PTP,
       count(CASE WHEN team = 'GC' AND dir = 'OB' THEN rpc END) AS GC_OB_RPC,
       count(CASE WHEN team = 'GC' AND dir = 'OB' AND pp THEN rpc END) AS GC_OB_PTP,
       count(CASE WHEN team = 'GC' AND dir = 'IB' THEN rpc END) AS GC_IB_RPC,
       count(CASE WHEN team = 'GC' AND dir = 'IB' AND pp THEN rpc END) AS GC_IB_PTP,
       count(CASE WHEN team = 'CR' THEN rpc END) AS CR_RPC,
       count(CASE WHEN team = 'CR' AND pp THEN rpc END) AS CR_PTP,
       count(CASE WHEN team = 'CR' AND dir = 'OB' THEN rpc END) AS CR_OB_RPC,
       count(CASE WHEN team = 'CR' AND dir = 'OB' AND pp THEN rpc END) AS CR_OB_PTP,
       count(CASE WHEN team = 'CR' AND dir = 'IB' THEN rpc END) AS CR_IB_RPC,
       count(CASE WHEN team = 'CR' AND dir = 'IB' AND pp THEN rpc END) AS CR_IB_PTP
FROM p
WHERE snapshot_date IS NOT NULL AND associate IS NOT NULL
GROUP BY batch_date, sheet, associate, snapshot_date
