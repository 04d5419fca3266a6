-- Expected result of clean_email, in DuckDB SQL over the raw tables.
WITH e AS (SELECT record_seq, regexp_replace(lower(email), '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS email FROM customer_records)
SELECT record_seq, email, CASE WHEN contains(email, '@') THEN split_part(email, '@', 2) END AS email_domain FROM e
