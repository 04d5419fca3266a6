-- Expected result of backlog_aging, in DuckDB SQL over the raw tables.
WITH cust_kept AS (SELECT * FROM customer_records WHERE customer_uuid IS NOT NULL),
customers AS (
  SELECT row_number() OVER (ORDER BY record_seq) AS customer_id, customer_uuid,
         (CASE WHEN age_group IS NULL THEN 'Unknown' WHEN lower(age_group) = '18-25' THEN '18-25' WHEN lower(age_group) = '26-35' THEN '26-35' WHEN lower(age_group) = '36-45' THEN '36-45' WHEN lower(age_group) = '46-55' THEN '46-55' WHEN lower(age_group) = '56-65' THEN '56-65' WHEN lower(age_group) = '65+' THEN '65+' WHEN lower(age_group) = '65 and above' THEN '65+' WHEN lower(age_group) = 'senior' THEN '65+' WHEN lower(age_group) = 'young adult' THEN '18-25' WHEN lower(age_group) = 'middle aged' THEN '36-45' ELSE age_group END) AS age_group, (CASE WHEN region IS NULL THEN 'Unknown' WHEN lower(region) = 'north' THEN 'North' WHEN lower(region) = 'south' THEN 'South' WHEN lower(region) = 'east' THEN 'East' WHEN lower(region) = 'west' THEN 'West' WHEN lower(region) = 'central' THEN 'Central' WHEN lower(region) = 'northeast' THEN 'North' WHEN lower(region) = 'northwest' THEN 'North' WHEN lower(region) = 'southeast' THEN 'South' WHEN lower(region) = 'southwest' THEN 'South' ELSE array_to_string(list_transform(regexp_extract_all(region, '\p{L}+|\P{L}+'), lambda t: upper(t[1]) || lower(t[2:])), '') END) AS region,
         (CASE WHEN customer_type IS NULL THEN 'Standard' WHEN lower(customer_type) = 'premium' THEN 'Premium' WHEN lower(customer_type) = 'standard' THEN 'Standard' WHEN lower(customer_type) = 'basic' THEN 'Basic' WHEN lower(customer_type) = 'vip' THEN 'Premium' WHEN lower(customer_type) = 'regular' THEN 'Standard' WHEN lower(customer_type) = 'free' THEN 'Basic' ELSE array_to_string(list_transform(regexp_extract_all(customer_type, '\p{L}+|\P{L}+'), lambda t: upper(t[1]) || lower(t[2:])), '') END) AS customer_type, (CASE WHEN gender IS NULL THEN 'Prefer not to say' WHEN lower(gender) = 'male' THEN 'Male' WHEN lower(gender) = 'female' THEN 'Female' WHEN lower(gender) = 'other' THEN 'Other' WHEN lower(gender) = 'prefer not to say' THEN 'Prefer not to say' WHEN lower(gender) = 'm' THEN 'Male' WHEN lower(gender) = 'f' THEN 'Female' WHEN lower(gender) = 'non-binary' THEN 'Other' WHEN lower(gender) = 'unknown' THEN 'Prefer not to say' ELSE array_to_string(list_transform(regexp_extract_all(gender, '\p{L}+|\P{L}+'), lambda t: upper(t[1]) || lower(t[2:])), '') END) AS gender,
         record_seq
  FROM (SELECT * FROM cust_kept QUALIFY row_number() OVER (PARTITION BY customer_uuid ORDER BY record_seq) = 1)),
enriched AS (
  SELECT record_seq, complaint_uuid, customer_uuid, complaint_type, created_at AS source_created_at,
         regexp_replace(trim(regexp_replace(coalesce(complaint_text, ''), '[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+', ' ', 'g')), '[^\p{L}\p{N}_ .,!?''\-]', '', 'g') AS complaint_text, (CASE WHEN regexp_matches(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$') AND substr(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 1, 4) <> '0000' THEN try_cast(replace(regexp_replace(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) WHEN regexp_matches(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') AND split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 3) <> '0000' THEN try_cast(split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 3) || '-' || lpad(split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 1), 2, '0') || '-' || lpad(split_part(regexp_replace(complaint_date, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '/', 2), 2, '0') AS TIMESTAMP) END) AS complaint_date, severity AS stated
  FROM complaint_records),
tc AS (SELECT *, (CASE WHEN contains(lower(complaint_text), 'outage') OR contains(lower(complaint_text), 'breach') OR contains(lower(complaint_text), 'safety') OR contains(lower(complaint_text), 'emergency') OR contains(lower(complaint_text), 'urgent') OR contains(lower(complaint_text), 'critical') THEN 'Critical' WHEN contains(lower(complaint_text), 'billing error') OR contains(lower(complaint_text), 'major') OR contains(lower(complaint_text), 'disruption') OR contains(lower(complaint_text), 'serious') OR contains(lower(complaint_text), 'important') THEN 'High' WHEN contains(lower(complaint_text), 'feature') OR contains(lower(complaint_text), 'minor') OR contains(lower(complaint_text), 'improvement') OR contains(lower(complaint_text), 'moderate') THEN 'Medium' WHEN contains(lower(complaint_text), 'inquiry') OR contains(lower(complaint_text), 'question') OR contains(lower(complaint_text), 'cosmetic') OR contains(lower(complaint_text), 'suggestion') THEN 'Low' ELSE coalesce(nullif(stated, ''), 'Medium') END) AS severity FROM enriched
       WHERE complaint_uuid IS NOT NULL AND customer_uuid IS NOT NULL AND complaint_date IS NOT NULL
         AND customer_uuid IN (SELECT customer_uuid FROM cust_kept)),
resolved AS (
  SELECT tc.*, c.customer_id, t.type_id, s.severity_id,
         c.customer_id IS NULL OR t.type_id IS NULL OR s.severity_id IS NULL AS dropped
  FROM tc LEFT JOIN customers c USING (customer_uuid)
  LEFT JOIN complaint_types t ON t.type_name = tc.complaint_type
  LEFT JOIN severity_levels s ON s.severity_name = tc.severity),
complaints AS (
  SELECT row_number() OVER (ORDER BY record_seq) AS complaint_id, * FROM (
    SELECT * FROM resolved WHERE NOT dropped
    QUALIFY row_number() OVER (PARTITION BY complaint_uuid ORDER BY record_seq) = 1)),
analytics AS (
  SELECT k.complaint_id, r.resolution_seq, k.complaint_uuid, c.customer_uuid, c.age_group, c.region, c.customer_type,
         c.gender, t.type_name AS complaint_type, t.category AS complaint_category, s.severity_name,
         CAST(s.severity_level AS INTEGER) AS severity_level, k.complaint_date, r.resolution_status, r.resolution_date,
         CAST(r.resolution_time_hours AS DOUBLE) AS resolution_time_hours,
         date_diff('microsecond', k.complaint_date, r.resolution_date) / 3600000000.0 AS actual_resolution_hours
  FROM complaints k JOIN customers c ON c.customer_id = k.customer_id
  JOIN complaint_types t ON t.type_id = k.type_id JOIN severity_levels s ON s.severity_id = k.severity_id
  LEFT JOIN resolution_records r ON r.complaint_uuid = k.complaint_uuid),
summary AS (
  SELECT CAST(complaint_date AS DATE) AS complaint_day, region, complaint_category, severity_name,
         count(*) AS complaint_count, avg(resolution_time_hours) AS avg_resolution_hours
  FROM analytics GROUP BY ALL),
open_ AS (SELECT k.*, s.severity_name, CAST(floor(date_diff('microsecond', k.complaint_date, TIMESTAMP '2026-01-01 00:00:00') / 86400000000.0) AS INTEGER) AS age FROM complaints k
          JOIN severity_levels s ON s.severity_id = k.severity_id
          WHERE k.complaint_uuid NOT IN (SELECT complaint_uuid FROM resolution_records WHERE resolution_status IN ('Resolved', 'Closed')))
SELECT severity_name, CASE WHEN age < 0 THEN 'future' WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7'
                           WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+' END AS band,
       count(*) AS complaints, min(complaint_date) AS oldest FROM open_ GROUP BY ALL
