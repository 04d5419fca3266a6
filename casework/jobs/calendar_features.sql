-- Expected result of calendar_features, in DuckDB SQL over the raw tables.
WITH p AS (SELECT record_seq, (CASE WHEN regexp_matches(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$') AND substr(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 1, 4) <> '0000' THEN try_cast(replace(regexp_replace(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_matches(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') AND split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 3) <> '0000' THEN try_cast(split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 3) || '-' || lpad(split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 1), 2, '0') || '-' || lpad(split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 2), 2, '0') AS TIMESTAMP) END) AS ts FROM complaint_records)
SELECT record_seq, CAST(year(ts) AS INTEGER) AS complaint_year, CAST(month(ts) AS INTEGER) AS complaint_month,
       dayname(ts) AS complaint_day_of_week, CAST(hour(ts) AS INTEGER) AS complaint_hour FROM p
