-- Per business day and calling agent: queued accounts reached, accounts that promised, and rates.
WITH m AS (
  SELECT DISTINCT c.source_file, c.row_pos, c.batch_date, c.account_id, coalesce(c.agent, '') AS agent,
         starts_with(coalesce(c.result_code, ''), 'PP') AS pp
  FROM call_log c
  WHERE EXISTS (SELECT 1 FROM queue_snapshot q WHERE q.batch_date = c.batch_date AND q.account_id = c.account_id
                AND q.account_id <> '')
),
a AS (
  SELECT batch_date, agent, count(DISTINCT account_id) AS reached,
         count(DISTINCT CASE WHEN pp THEN account_id END) AS promised
  FROM m GROUP BY batch_date, agent
),
t AS (
  SELECT *, CASE WHEN starts_with(lower(regexp_replace(agent, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'gc') THEN 'GC'
                 WHEN starts_with(lower(regexp_replace(agent, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'cr') THEN 'CR'
                 ELSE 'HD' END AS team
  FROM a
)
SELECT batch_date, agent, team, reached, promised, CAST(promised AS DOUBLE) / reached AS promise_rate,
       CAST(sum(promised) OVER (PARTITION BY batch_date, team) AS DOUBLE)
         / sum(reached) OVER (PARTITION BY batch_date, team) AS team_promise_rate
FROM t
