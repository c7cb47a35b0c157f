-- Per business day and agent: calls by direction, promises, accounts, team, roster.
WITH c AS (
  SELECT batch_date, coalesce(agent, '') AS agent, account_id, CASE WHEN starts_with(upper(regexp_replace(coalesce(action_code, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'T') THEN 'OB' ELSE 'IB' END AS direction, (substring(coalesce(result_code, ''), 1, 2) = 'PP') AS pp
  FROM (SELECT DISTINCT * FROM call_log)
),
r AS (
  SELECT DISTINCT batch_date, associate FROM queue_snapshot
  WHERE account_id IS NOT NULL AND account_id <> '' AND associate IS NOT NULL AND associate <> ''
)
SELECT batch_date, agent,
       CASE WHEN starts_with(lower(regexp_replace(coalesce(agent, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'gc') THEN 'GC'
            WHEN starts_with(lower(regexp_replace(coalesce(agent, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'cr') THEN 'CR' ELSE 'HD' END AS team,
       count(*) AS calls,
       count(CASE WHEN direction = 'OB' THEN 1 END) AS outbound,
       count(CASE WHEN direction = 'IB' THEN 1 END) AS inbound,
       count(CASE WHEN pp THEN 1 END) AS promises,
       count(DISTINCT nullif(account_id, '')) AS accounts,
       EXISTS (SELECT 1 FROM r WHERE r.batch_date = c.batch_date AND r.associate = c.agent) AS on_roster
FROM c
GROUP BY batch_date, agent
