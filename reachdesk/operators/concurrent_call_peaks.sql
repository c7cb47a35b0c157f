-- Calls in progress per clock hour; the most at once is reached when an hour or a call begins.
WITH calls AS (
  SELECT call_ts AS begins, call_ts + to_seconds(duration_s) AS ends
  FROM (SELECT DISTINCT source_file, row_pos, call_ts, duration_s FROM call_log)
  WHERE call_ts IS NOT NULL AND duration_s > 0
),
touched AS (
  SELECT begins, ends,
         unnest(generate_series(date_trunc('hour', begins), ends - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start
  FROM calls
),
moments AS (SELECT DISTINCT hour_start, greatest(begins, hour_start) AS moment FROM touched),
busy AS (
  SELECT m.hour_start, m.moment, count(*) AS n FROM moments m
  JOIN touched t ON t.hour_start = m.hour_start AND t.begins <= m.moment AND t.ends > m.moment
  GROUP BY m.hour_start, m.moment
)
SELECT t.hour_start, t.calls, b.peak_calls
FROM (SELECT hour_start, count(*) AS calls FROM touched GROUP BY hour_start) t
JOIN (SELECT hour_start, max(n) AS peak_calls FROM busy GROUP BY hour_start) b ON b.hour_start = t.hour_start
