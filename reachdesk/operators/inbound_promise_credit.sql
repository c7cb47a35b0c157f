-- Promises on inbound calls with the latest earlier outbound call to the same account.
WITH calls AS (
  SELECT DISTINCT source_file, row_pos, batch_date, account_id, call_ts, agent,
         regexp_matches(coalesce(action_code, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[Tt]') AS outbound,
         starts_with(coalesce(result_code, ''), 'PP') AS promise
  FROM call_log
)
SELECT p.source_file, p.row_pos, p.batch_date, p.account_id, p.call_ts, p.agent,
       c.agent AS credited_agent, c.call_ts AS credited_ts
FROM calls p LEFT JOIN calls c
  ON c.account_id = p.account_id AND p.account_id <> '' AND c.outbound AND c.call_ts < p.call_ts AND c.agent <> ''
WHERE p.promise AND NOT p.outbound
QUALIFY row_number() OVER (PARTITION BY p.source_file, p.row_pos
                           ORDER BY c.call_ts DESC NULLS LAST, c.source_file DESC, c.row_pos DESC) = 1
