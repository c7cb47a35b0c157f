-- Two-character result prefix and promise flag of each call, untrimmed.
SELECT source_file, row_pos, result_code, substring(coalesce(result_code, ''), 1, 2) AS result_prefix, (substring(coalesce(result_code, ''), 1, 2) = 'PP') AS is_promise
FROM call_log
