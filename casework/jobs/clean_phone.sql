-- Expected result of clean_phone, in DuckDB SQL over the raw tables.
SELECT record_seq, regexp_replace(phone, '[^\p{Nd}+\-()\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]', '', 'g') AS phone FROM customer_records
