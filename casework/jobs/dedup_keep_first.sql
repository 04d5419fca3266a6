-- Expected result of dedup_keep_first, in DuckDB SQL over the raw tables.
SELECT 'customer' AS kind, min(record_seq) AS record_seq, customer_uuid AS uuid FROM customer_records GROUP BY customer_uuid
UNION ALL
SELECT 'complaint', min(record_seq), complaint_uuid FROM complaint_records GROUP BY complaint_uuid
