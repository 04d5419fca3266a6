-- Expected result of customer_segment, in DuckDB SQL over the raw tables.
WITH p AS (SELECT record_seq, customer_type, (CASE WHEN regexp_matches(regexp_replace(registration_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$') AND substr(regexp_replace(registration_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 1, 4) <> '0000' THEN try_cast(replace(regexp_replace(regexp_replace(registration_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_matches(regexp_replace(registration_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') AND split_part(regexp_replace(registration_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 3) <> '0000' THEN try_cast(split_part(regexp_replace(registration_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 3) || '-' || lpad(split_part(regexp_replace(registration_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 1), 2, '0') || '-' || lpad(split_part(regexp_replace(registration_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 2), 2, '0') AS TIMESTAMP) END) AS registration_ts FROM customer_records),
t AS (SELECT *, CAST(floor(date_diff('microsecond', registration_ts, TIMESTAMP '2026-01-01 00:00:00') / 86400000000.0) AS INTEGER) AS tenure_days FROM p)
SELECT record_seq, registration_ts, tenure_days,
  CASE WHEN customer_type = 'Premium' THEN 'High Value'
       WHEN customer_type = 'Standard' AND tenure_days > 365 THEN 'Loyal Standard'
       WHEN customer_type = 'Standard' THEN 'Standard' ELSE 'Basic' END AS customer_segment FROM t
