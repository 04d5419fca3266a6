-- Expected result of customer_as_of_complaint, in DuckDB SQL over the raw tables.
WITH details AS (SELECT record_seq, (CASE WHEN age_group IS NULL THEN 'Unknown' WHEN lower(age_group) = '18-25' THEN '18-25' WHEN lower(age_group) = '26-35' THEN '26-35' WHEN lower(age_group) = '36-45' THEN '36-45' WHEN lower(age_group) = '46-55' THEN '46-55' WHEN lower(age_group) = '56-65' THEN '56-65' WHEN lower(age_group) = '65+' THEN '65+' WHEN lower(age_group) = '65 and above' THEN '65+' WHEN lower(age_group) = 'senior' THEN '65+' WHEN lower(age_group) = 'young adult' THEN '18-25' WHEN lower(age_group) = 'middle aged' THEN '36-45' ELSE age_group END) AS age_group,
 (CASE WHEN region IS NULL THEN 'Unknown' WHEN lower(region) = 'north' THEN 'North' WHEN lower(region) = 'south' THEN 'South' WHEN lower(region) = 'east' THEN 'East' WHEN lower(region) = 'west' THEN 'West' WHEN lower(region) = 'central' THEN 'Central' WHEN lower(region) = 'northeast' THEN 'North' WHEN lower(region) = 'northwest' THEN 'North' WHEN lower(region) = 'southeast' THEN 'South' WHEN lower(region) = 'southwest' THEN 'South' ELSE array_to_string(list_transform(regexp_extract_all(region, '\p{L}+|\P{L}+'), lambda t: upper(t[1]) || lower(t[2:])), '') END) AS region,
 (CASE WHEN customer_type IS NULL THEN 'Standard' WHEN lower(customer_type) = 'premium' THEN 'Premium' WHEN lower(customer_type) = 'standard' THEN 'Standard' WHEN lower(customer_type) = 'basic' THEN 'Basic' WHEN lower(customer_type) = 'vip' THEN 'Premium' WHEN lower(customer_type) = 'regular' THEN 'Standard' WHEN lower(customer_type) = 'free' THEN 'Basic' ELSE array_to_string(list_transform(regexp_extract_all(customer_type, '\p{L}+|\P{L}+'), lambda t: upper(t[1]) || lower(t[2:])), '') END) AS customer_type,
 (CASE WHEN gender IS NULL THEN 'Prefer not to say' WHEN lower(gender) = 'male' THEN 'Male' WHEN lower(gender) = 'female' THEN 'Female' WHEN lower(gender) = 'other' THEN 'Other' WHEN lower(gender) = 'prefer not to say' THEN 'Prefer not to say' WHEN lower(gender) = 'm' THEN 'Male' WHEN lower(gender) = 'f' THEN 'Female' WHEN lower(gender) = 'non-binary' THEN 'Other' WHEN lower(gender) = 'unknown' THEN 'Prefer not to say' ELSE array_to_string(list_transform(regexp_extract_all(gender, '\p{L}+|\P{L}+'), lambda t: upper(t[1]) || lower(t[2:])), '') END) AS gender FROM customer_records),
picked AS (
  SELECT k.record_seq, k.customer_uuid, c.record_seq AS customer_record_seq
  FROM complaint_records k LEFT JOIN customer_records c ON c.customer_uuid = k.customer_uuid
  QUALIFY row_number() OVER (PARTITION BY k.record_seq ORDER BY c.created_at > k.created_at,
    CASE WHEN c.created_at <= k.created_at THEN -epoch_us(c.created_at) ELSE epoch_us(c.created_at) END,
    CASE WHEN c.created_at <= k.created_at THEN -c.record_seq ELSE c.record_seq END) = 1)
SELECT p.*, d.age_group, d.region, d.customer_type, d.gender FROM picked p LEFT JOIN details d ON d.record_seq = p.customer_record_seq
