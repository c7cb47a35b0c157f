-- Accounts called outbound more than seven times in the seven days that end with a call date.
WITH daily AS (
  SELECT account_id, CAST(call_ts AS DATE) AS call_date, count(*) AS calls
  FROM (SELECT DISTINCT source_file, row_pos, account_id, call_ts, action_code FROM call_log)
  WHERE call_ts IS NOT NULL AND account_id IS NOT NULL AND account_id <> ''
    AND regexp_matches(coalesce(action_code, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[Tt]')
  GROUP BY account_id, CAST(call_ts AS DATE)
)
SELECT a.account_id, a.call_date, a.calls AS calls_on_date, CAST(sum(b.calls) AS BIGINT) AS calls_in_7_days
FROM daily a JOIN daily b ON b.account_id = a.account_id AND b.call_date BETWEEN a.call_date - 6 AND a.call_date
GROUP BY a.account_id, a.call_date, a.calls
HAVING sum(b.calls) > 7
