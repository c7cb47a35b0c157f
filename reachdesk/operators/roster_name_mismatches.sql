-- Calling agents that match a roster name only after stripping white space and folding case.
WITH r AS (
  SELECT DISTINCT batch_date, associate FROM queue_snapshot
  WHERE account_id IS NOT NULL AND account_id <> '' AND associate IS NOT NULL AND associate <> ''
),
a AS (
  SELECT batch_date, agent, count(*) AS calls
  FROM (SELECT DISTINCT * FROM call_log)
  WHERE agent IS NOT NULL AND agent <> ''
  GROUP BY batch_date, agent
)
SELECT a.batch_date, a.agent, r.associate, a.calls
FROM a JOIN r ON a.batch_date = r.batch_date
             AND lower(regexp_replace(coalesce(a.agent, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = lower(regexp_replace(coalesce(r.associate, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
WHERE NOT EXISTS (SELECT 1 FROM r r2 WHERE r2.batch_date = a.batch_date AND r2.associate = a.agent)
