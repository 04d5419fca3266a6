-- Expected result of analytics_preview, in DuckDB SQL over the raw tables.
WITH ec AS (
  SELECT * FROM customer_records QUALIFY row_number() OVER (PARTITION BY customer_uuid ORDER BY record_seq) = 1),
ext_customers AS (
  SELECT record_seq, customer_uuid, regexp_replace(array_to_string(list_transform(regexp_extract_all(first_name, '\p{L}+|\P{L}+'), lambda t: upper(t[1]) || lower(t[2:])), ''), '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS first_name, regexp_replace(array_to_string(list_transform(regexp_extract_all(last_name, '\p{L}+|\P{L}+'), lambda t: upper(t[1]) || lower(t[2:])), ''), '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS last_name,
         regexp_replace(lower(email), '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS email, regexp_replace(phone, '[^\p{Nd}+\-()\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]', '', 'g') AS phone,
         age_group, region, customer_type, gender, (CASE WHEN regexp_matches(regexp_replace(registration_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$') AND substr(regexp_replace(registration_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 1, 4) <> '0000' THEN try_cast(replace(regexp_replace(regexp_replace(registration_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_matches(regexp_replace(registration_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') AND split_part(regexp_replace(registration_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 3) <> '0000' THEN try_cast(split_part(regexp_replace(registration_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 3) || '-' || lpad(split_part(regexp_replace(registration_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 1), 2, '0') || '-' || lpad(split_part(regexp_replace(registration_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 2), 2, '0') AS TIMESTAMP) END) AS registration_ts FROM ec),
ext_customers2 AS (
  SELECT *, first_name || ' ' || last_name AS full_name,
         CASE WHEN contains(email, '@') THEN split_part(email, '@', 2) END AS email_domain,
         CAST(floor(date_diff('microsecond', registration_ts, TIMESTAMP '2026-01-01 00:00:00') / 86400000000.0) AS INTEGER) AS tenure_days FROM ext_customers),
ext_customers3 AS (
  SELECT *, CASE WHEN customer_type = 'Premium' THEN 'High Value'
                 WHEN customer_type = 'Standard' AND tenure_days > 365 THEN 'Loyal Standard'
                 WHEN customer_type = 'Standard' THEN 'Standard' ELSE 'Basic' END AS customer_segment FROM ext_customers2),
ek AS (
  SELECT * FROM complaint_records WHERE NOT (complaint_date IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$') AND substr(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 1, 4) <> '0000' THEN try_cast(replace(regexp_replace(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_matches(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') AND split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 3) <> '0000' THEN try_cast(split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 3) || '-' || lpad(split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 1), 2, '0') || '-' || lpad(split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 2), 2, '0') AS TIMESTAMP) END) IS NULL)
  QUALIFY row_number() OVER (PARTITION BY complaint_uuid ORDER BY record_seq) = 1),
ek2 AS (
  SELECT record_seq, complaint_uuid, customer_uuid, regexp_replace(complaint_type, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS complaint_type, regexp_replace(severity, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS severity,
         regexp_replace(complaint_text, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS complaint_text, regexp_replace(status, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS status, regexp_replace(channel, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS channel, priority,
         (CASE WHEN regexp_matches(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$') AND substr(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 1, 4) <> '0000' THEN try_cast(replace(regexp_replace(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_matches(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') AND split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 3) <> '0000' THEN try_cast(split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 3) || '-' || lpad(split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 1), 2, '0') || '-' || lpad(split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 2), 2, '0') AS TIMESTAMP) END) AS complaint_ts FROM ek),
ext_complaints AS (
  SELECT ek2.*, CAST(length(complaint_text) AS INTEGER) AS complaint_length, CAST(len(regexp_extract_all(complaint_text, '[^\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+')) AS INTEGER) AS word_count,
         dayname(complaint_ts) AS complaint_day_of_week, monthname(complaint_ts) AS complaint_month,
         CAST(hour(complaint_ts) AS INTEGER) AS complaint_hour, coalesce(dayofweek(complaint_ts) IN (0, 6), false) AS is_weekend,
         CAST(l.severity_score AS INTEGER) AS severity_score, CAST(l.severity_score * (5 - priority) AS INTEGER) AS urgency_score,
         (CAST(contains(lower(complaint_text), 'bad') AS INTEGER) + CAST(contains(lower(complaint_text), 'terrible') AS INTEGER) + CAST(contains(lower(complaint_text), 'awful') AS INTEGER) + CAST(contains(lower(complaint_text), 'horrible') AS INTEGER) + CAST(contains(lower(complaint_text), 'worst') AS INTEGER) + CAST(contains(lower(complaint_text), 'hate') AS INTEGER) + CAST(contains(lower(complaint_text), 'angry') AS INTEGER) + CAST(contains(lower(complaint_text), 'frustrated') AS INTEGER)) AS neg, (CAST(contains(lower(complaint_text), 'good') AS INTEGER) + CAST(contains(lower(complaint_text), 'great') AS INTEGER) + CAST(contains(lower(complaint_text), 'excellent') AS INTEGER) + CAST(contains(lower(complaint_text), 'amazing') AS INTEGER) + CAST(contains(lower(complaint_text), 'love') AS INTEGER) + CAST(contains(lower(complaint_text), 'happy') AS INTEGER) + CAST(contains(lower(complaint_text), 'satisfied') AS INTEGER)) AS pos
  FROM ek2 LEFT JOIN severity_levels l ON l.severity_name = ek2.severity),
ext_complaints2 AS (
  SELECT *, CASE WHEN neg IS NULL THEN NULL WHEN neg > pos THEN 'Negative' WHEN pos > neg THEN 'Positive' ELSE 'Neutral' END AS sentiment
  FROM ext_complaints),
wh_customers AS (
  SELECT row_number() OVER (ORDER BY record_seq) AS customer_id, * FROM ext_customers3
  WHERE customer_uuid IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL),
wh_complaints AS (
  SELECT row_number() OVER (ORDER BY k.record_seq) AS complaint_id, k.*, c.customer_id, CAST(k.complaint_ts AS DATE) AS complaint_date
  FROM ext_complaints2 k JOIN wh_customers c USING (customer_uuid)
  WHERE k.complaint_uuid IS NOT NULL AND k.complaint_type IS NOT NULL AND k.complaint_text IS NOT NULL AND k.severity IS NOT NULL
    AND k.priority IS NOT NULL AND k.status IS NOT NULL AND k.complaint_ts IS NOT NULL),
analytics_ext AS (
  SELECT k.complaint_uuid, k.complaint_id, r.resolution_seq, c.customer_uuid, c.full_name, c.email, c.customer_type,
         c.customer_segment, c.region, c.age_group, c.gender, k.complaint_type, k.complaint_text, k.severity,
         CAST(s.severity_level AS INTEGER) AS severity_level, k.priority, CAST(k.urgency_score AS DECIMAL(10,2)) AS urgency_score,
         k.status, k.channel, k.sentiment, k.complaint_date, k.complaint_day_of_week, k.complaint_month, k.is_weekend,
         CAST(r.resolution_time_hours AS DOUBLE) AS resolution_time_hours, r.resolution_status, r.resolution_date,
         r.customer_satisfaction_score, date_diff('day', k.complaint_date, DATE '2026-01-01') AS days_since_complaint
  FROM wh_complaints k JOIN wh_customers c ON c.customer_id = k.customer_id
  LEFT JOIN severity_levels s ON s.severity_name = k.severity
  LEFT JOIN resolution_records r ON r.complaint_uuid = k.complaint_uuid),
first_hours AS (
  SELECT complaint_uuid, arg_min(CAST(resolution_time_hours AS DOUBLE), resolution_seq) AS hours
  FROM resolution_records WHERE resolution_time_hours IS NOT NULL GROUP BY complaint_uuid),
summary_ext AS (
  SELECT k.complaint_date AS complaint_day, count(*) AS total_complaints,
         count(*) FILTER (WHERE severity = 'Critical') AS critical_complaints, count(*) FILTER (WHERE severity = 'High') AS high_complaints,
         count(*) FILTER (WHERE severity = 'Medium') AS medium_complaints, count(*) FILTER (WHERE severity = 'Low') AS low_complaints,
         count(*) FILTER (WHERE status = 'Resolved') AS resolved_complaints, avg(f.hours) AS avg_resolution_hours,
         avg(CAST(urgency_score AS DOUBLE)) AS avg_urgency_score
  FROM wh_complaints k LEFT JOIN first_hours f USING (complaint_uuid) GROUP BY k.complaint_date) SELECT * FROM analytics_ext ORDER BY complaint_id, resolution_seq NULLS FIRST LIMIT 10
