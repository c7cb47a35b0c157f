-- Weighted mean of each team's calls in the same clock hour on earlier business days.
WITH calls AS (
  SELECT CAST(call_ts AS DATE) AS day, hour(call_ts) AS hour,
         CASE WHEN regexp_matches(coalesce(agent, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[gG][cC]') THEN 'GC'
              WHEN regexp_matches(coalesce(agent, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[cC][rR]') THEN 'CR' ELSE 'HD' END AS team
  FROM (SELECT DISTINCT source_file, row_pos, call_ts, agent FROM call_log) WHERE call_ts IS NOT NULL
),
business AS (
  SELECT batch_date AS day, row_number() OVER (ORDER BY batch_date DESC) AS back
  FROM (SELECT DISTINCT batch_date FROM call_log)
),
coming AS (
  SELECT CAST(day + n AS DATE) AS day FROM business, (SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS n)
  WHERE back = 1 AND isodow(day + n) <= 5
),
targets AS (
  SELECT day, 6 AS since, true AS past FROM business WHERE back <= 5
  UNION ALL SELECT day, 1, false FROM coming
),
grid AS (
  SELECT * FROM targets, (SELECT unnest(range(24)) AS hour), (SELECT unnest(['GC', 'CR', 'HD']) AS team)
),
volumes AS (SELECT day, hour, team, count(*) AS calls FROM calls GROUP BY ALL),
weighted AS (
  SELECT t.day, t.since, b.day AS earlier,
         power(0.5, (b.back - t.since) / 20.0) * CASE WHEN isodow(b.day) = isodow(t.day) THEN 3 ELSE 1 END AS weight
  FROM targets t JOIN business b ON b.back >= t.since
)
SELECT g.day AS target_date, CAST(g.hour AS INTEGER) AS hour, g.team,
       coalesce((SELECT sum(w.weight * coalesce(v.calls, 0)) / sum(w.weight) FROM weighted w
                 LEFT JOIN volumes v ON v.day = w.earlier AND v.hour = g.hour AND v.team = g.team
                 WHERE w.day = g.day), 0) AS forecast,
       CASE WHEN g.past THEN coalesce(a.calls, 0) END AS actual
FROM grid g LEFT JOIN volumes a ON a.day = g.day AND a.hour = g.hour AND a.team = g.team
