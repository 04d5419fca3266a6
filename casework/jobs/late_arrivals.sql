-- Expected result of late_arrivals, in DuckDB SQL over the raw tables.
WITH parsed AS (SELECT *, (CASE WHEN regexp_matches(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$') AND substr(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 1, 4) <> '0000' THEN try_cast(replace(regexp_replace(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_matches(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') AND split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 3) <> '0000' THEN try_cast(split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 3) || '-' || lpad(split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 1), 2, '0') || '-' || lpad(split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 2), 2, '0') AS TIMESTAMP) END) AS complaint_ts FROM complaint_records), l AS (SELECT batch_id, complaint_ts, created_at, CAST(floor(date_diff('microsecond', complaint_ts, created_at) / 86400000000.0) AS INTEGER) AS lag FROM parsed)
SELECT batch_id, count(complaint_ts) AS record_count, count(*) FILTER (WHERE complaint_ts IS NOT NULL AND lag > 7) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE complaint_ts > created_at) AS future_rows,
       count(*) FILTER (WHERE complaint_ts IS NULL) AS unparsed_rows FROM l GROUP BY batch_id
