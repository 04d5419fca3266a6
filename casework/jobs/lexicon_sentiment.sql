-- Expected result of lexicon_sentiment, in DuckDB SQL over the raw tables.
WITH t AS (SELECT record_seq, lower(regexp_replace(complaint_text, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS t FROM complaint_records),
h AS (SELECT record_seq, (CAST(contains(t, 'bad') AS INTEGER) + CAST(contains(t, 'terrible') AS INTEGER) + CAST(contains(t, 'awful') AS INTEGER) + CAST(contains(t, 'horrible') AS INTEGER) + CAST(contains(t, 'worst') AS INTEGER) + CAST(contains(t, 'hate') AS INTEGER) + CAST(contains(t, 'angry') AS INTEGER) + CAST(contains(t, 'frustrated') AS INTEGER)) AS negative_hits, (CAST(contains(t, 'good') AS INTEGER) + CAST(contains(t, 'great') AS INTEGER) + CAST(contains(t, 'excellent') AS INTEGER) + CAST(contains(t, 'amazing') AS INTEGER) + CAST(contains(t, 'love') AS INTEGER) + CAST(contains(t, 'happy') AS INTEGER) + CAST(contains(t, 'satisfied') AS INTEGER)) AS positive_hits FROM t)
SELECT record_seq, negative_hits, positive_hits,
  CASE WHEN negative_hits IS NULL THEN NULL WHEN negative_hits > positive_hits THEN 'Negative'
       WHEN positive_hits > negative_hits THEN 'Positive' ELSE 'Neutral' END AS sentiment FROM h
