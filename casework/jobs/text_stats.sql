-- Expected result of text_stats, in DuckDB SQL over the raw tables.
WITH t AS (SELECT record_seq, regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g') AS c, regexp_replace(complaint_text, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS r FROM complaint_records)
SELECT record_seq, CAST(length(c) AS INTEGER) AS clean_length, CAST(len(regexp_extract_all(c, '[^\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+')) AS INTEGER) AS clean_word_count,
       CAST(length(r) AS INTEGER) AS raw_length, CAST(len(regexp_extract_all(r, '[^\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+')) AS INTEGER) AS raw_word_count FROM t
