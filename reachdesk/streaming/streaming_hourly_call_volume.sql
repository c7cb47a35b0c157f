-- Calls, outbound calls and promises per hour of call time and team, each source row once.
SELECT date_trunc('hour', call_ts) AS window_start,
       CASE WHEN starts_with(lower(regexp_replace(coalesce(agent, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'gc') THEN 'GC'
            WHEN starts_with(lower(regexp_replace(coalesce(agent, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'cr') THEN 'CR'
            ELSE 'HD' END AS team,
       count(*) AS calls,
       count(CASE WHEN starts_with(upper(regexp_replace(coalesce(action_code, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'T')
                  THEN 1 END) AS outbound,
       count(CASE WHEN starts_with(coalesce(result_code, ''), 'PP') THEN 1 END) AS promises
FROM (SELECT DISTINCT * FROM call_log)
WHERE call_ts IS NOT NULL
GROUP BY ALL
