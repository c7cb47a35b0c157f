-- Outbound attempts per account up to its first promise, counted per bucket of the day.
WITH calls AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY call_ts, source_file, row_pos) AS place
  FROM (SELECT DISTINCT source_file, row_pos, batch_date, account_id, call_ts,
               regexp_matches(coalesce(action_code, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[Tt]') AS outbound,
               starts_with(coalesce(result_code, ''), 'PP') AS promise
        FROM call_log WHERE call_ts IS NOT NULL AND account_id IS NOT NULL AND account_id <> '')
),
attempts AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY place) AS attempt FROM calls c
  WHERE outbound AND NOT EXISTS (SELECT 1 FROM calls p WHERE p.account_id = c.account_id AND p.promise AND p.place < c.place)
)
SELECT sheet AS bucket, attempt, count(*) AS accounts, count(*) FILTER (promise) AS promised,
       count(*) FILTER (promise) / count(*) AS promise_rate
FROM attempts JOIN (SELECT DISTINCT batch_date, account_id, sheet FROM queue_snapshot) q USING (batch_date, account_id)
GROUP BY sheet, attempt
