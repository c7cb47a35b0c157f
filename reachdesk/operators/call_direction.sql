-- Direction of each call: outbound when the stripped, upper-cased action code starts with T.
SELECT source_file, row_pos, action_code, CASE WHEN starts_with(upper(regexp_replace(coalesce(action_code, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'T') THEN 'OB' ELSE 'IB' END AS direction
FROM call_log
