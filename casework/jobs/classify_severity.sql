-- Expected result of classify_severity, in DuckDB SQL over the raw tables.
WITH classified AS (SELECT record_seq, severity AS stated_severity, (CASE WHEN contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'outage') OR contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'breach') OR contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'safety') OR contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'emergency') OR contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'urgent') OR contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'critical') THEN 'Critical' WHEN contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'billing error') OR contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'major') OR contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'disruption') OR contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'serious') OR contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'important') THEN 'High' WHEN contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'feature') OR contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'minor') OR contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'improvement') OR contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'moderate') THEN 'Medium' WHEN contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'inquiry') OR contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'question') OR contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'cosmetic') OR contains(lower(regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g')), 'suggestion') THEN 'Low' ELSE coalesce(nullif(severity, ''), 'Medium') END) AS severity FROM complaint_records) SELECT record_seq, stated_severity, severity FROM classified
