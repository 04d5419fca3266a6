-- Expected result of clean_names, in DuckDB SQL over the raw tables.
WITH n AS (SELECT record_seq, regexp_replace(array_to_string(list_transform(regexp_extract_all(first_name, '\p{L}+|\P{L}+'), lambda t: upper(t[1]) || lower(t[2:])), ''), '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS first_name, regexp_replace(array_to_string(list_transform(regexp_extract_all(last_name, '\p{L}+|\P{L}+'), lambda t: upper(t[1]) || lower(t[2:])), ''), '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS last_name FROM customer_records)
SELECT record_seq, first_name, last_name, first_name || ' ' || last_name AS full_name FROM n
