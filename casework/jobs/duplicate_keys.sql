-- Expected result of duplicate_keys, in DuckDB SQL over the raw tables.
SELECT 'customer_records' AS table_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_uuid FROM customer_records)) AS duplicates FROM customer_records
UNION ALL
SELECT 'complaint_records', count(*) - (SELECT count(*) FROM (SELECT DISTINCT complaint_uuid FROM complaint_records)) FROM complaint_records
