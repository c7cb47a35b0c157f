-- Whether each landed file is read, with no type, with the type of workbooks and with another one.
WITH named AS (
  SELECT path, regexp_extract(regexp_extract(path, '[^/]*$'), '\.([^.]*)$', 1) AS written,
         unnest(['', 'excel', ' Excel ', 'csv']) AS requested_type
  FROM landing_files
)
SELECT path, requested_type,
       CASE WHEN trim(lower(requested_type)) NOT IN ('', 'excel') THEN 'unsupported_type'
            WHEN lower(written) IN ('xls', 'xlsb') THEN 'convert'
            WHEN lower(written) IN ('xlsx', 'xlsm') THEN 'read'
            WHEN trim(lower(requested_type)) = 'excel' THEN 'read_with_warning'
            ELSE 'unknown_format' END AS decision,
       written IN ('xls', 'xlsx', 'xlsb', 'xlsm') AS exact_case
FROM named
