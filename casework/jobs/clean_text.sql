-- Expected result of clean_text, in DuckDB SQL over the raw tables.
SELECT record_seq, regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g') AS complaint_text_clean FROM complaint_records
