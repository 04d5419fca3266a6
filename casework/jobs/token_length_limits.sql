-- Expected result of token_length_limits, in DuckDB SQL over the raw tables.
WITH d AS (SELECT coalesce(len(regexp_extract_all(text, '[^\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+')), 0) AS words FROM documents)
SELECT l.words AS token_limit, count(*) FILTER (WHERE d.words <= l.words) AS documents_fit, CAST(sum(least(d.words, l.words)) AS BIGINT) AS tokens_kept
FROM (SELECT DISTINCT words FROM d) l CROSS JOIN d GROUP BY l.words
