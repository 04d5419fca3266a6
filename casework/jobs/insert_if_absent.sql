-- Expected result of insert_if_absent, in DuckDB SQL over the raw tables.
SELECT 'customer_records' AS table_name, count(DISTINCT customer_uuid) AS inserted,
       count(*) - count(DISTINCT customer_uuid) AS skipped FROM customer_records
UNION ALL
SELECT 'complaint_records', count(DISTINCT complaint_uuid), count(*) - count(DISTINCT complaint_uuid) FROM complaint_records
