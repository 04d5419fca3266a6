-- Expected result of duplicate_rows, in DuckDB SQL over the raw tables.
SELECT 'customer_records' AS table_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_uuid, first_name, last_name, email, phone, age_group, region, customer_type, gender, registration_date FROM customer_records)) AS duplicates FROM customer_records
UNION ALL
SELECT 'complaint_records', count(*) - (SELECT count(*) FROM (SELECT DISTINCT complaint_uuid, customer_uuid, complaint_type, severity, complaint_text, complaint_date, status, priority, channel FROM complaint_records)) FROM complaint_records
