-- Expected result of urgency_score, in DuckDB SQL over the raw tables.
WITH s AS (SELECT record_seq, regexp_replace(severity, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS severity, priority FROM complaint_records),
k AS (SELECT s.*, CAST(l.severity_score AS INTEGER) AS severity_score FROM s LEFT JOIN severity_levels l ON l.severity_name = s.severity)
SELECT record_seq, severity, severity_score, CAST(severity_score * (5 - priority) AS INTEGER) AS urgency_score FROM k
