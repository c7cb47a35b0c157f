-- Accounts with a row whose known values no other account has on that day, for each choice of known values.
WITH choices AS (
  SELECT s, d, b, p,
         concat_ws('+', CASE WHEN s THEN 'sheet' END, CASE WHEN d THEN 'days_delinquent' END,
                   CASE WHEN b THEN 'balance_due' END, CASE WHEN p THEN 'last_payment_date' END) AS known
  FROM (SELECT unnest([true, false]) AS s), (SELECT unnest([true, false]) AS d),
       (SELECT unnest([true, false]) AS b), (SELECT unnest([true, false]) AS p)
  WHERE s OR d OR b OR p
),
seen AS (
  SELECT known, batch_date, account_id, CASE WHEN s THEN sheet END AS sheet, CASE WHEN d THEN days_delinquent END AS days,
         CASE WHEN b THEN balance_due END AS balance, CASE WHEN p THEN last_payment_date END AS payment
  FROM queue_snapshot, choices WHERE account_id IS NOT NULL AND account_id <> ''
),
alike AS (
  SELECT known, batch_date, min(account_id) AS account_id FROM seen
  GROUP BY known, batch_date, sheet, days, balance, payment HAVING count(DISTINCT account_id) = 1
)
SELECT s.batch_date, s.known, count(DISTINCT s.account_id) AS accounts, count(DISTINCT a.account_id) AS singled_out
FROM seen s LEFT JOIN alike a ON a.known = s.known AND a.batch_date = s.batch_date AND a.account_id = s.account_id
GROUP BY s.batch_date, s.known
