-- Calls that happened on a calendar day before their export's business day.
SELECT source_file, row_pos, batch_date, call_ts, loaded_at,
       CAST(date_diff('day', CAST(call_ts AS DATE), batch_date) AS INTEGER) AS days_late
FROM (SELECT DISTINCT * FROM call_log)
WHERE call_ts IS NOT NULL AND CAST(call_ts AS DATE) < batch_date
