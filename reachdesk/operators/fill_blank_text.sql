-- Call log with null text values read as ''.
SELECT source_file, row_pos, batch_date, loaded_at, coalesce(account_id, '') AS account_id, call_ts,
       coalesce(agent, '') AS agent, coalesce(action_code, '') AS action_code,
       coalesce(result_code, '') AS result_code, duration_s
FROM call_log
