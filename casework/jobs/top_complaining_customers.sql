-- Expected result of top_complaining_customers, in DuckDB SQL over the raw tables.
WITH n AS (SELECT customer_uuid FROM complaint_records WHERE customer_uuid IS NOT NULL)
SELECT customer_uuid, count(*) AS complaints, count(*) / (SELECT count(*) FROM n) AS share
FROM n GROUP BY customer_uuid ORDER BY complaints DESC, customer_uuid LIMIT 20
