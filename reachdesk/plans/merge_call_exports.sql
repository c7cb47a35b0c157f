-- The clean call table after all merges: one row per (source_file, row_pos), values as given.
SELECT DISTINCT source_file, row_pos, batch_date, loaded_at, account_id, call_ts, agent, action_code,
       result_code, duration_s
FROM call_log
