-- Expected result of batch_reconciliation, in DuckDB SQL over the raw tables.
WITH c AS (SELECT batch_id, count(*) AS n FROM customer_records GROUP BY batch_id),
k AS (SELECT batch_id, count(*) AS n FROM complaint_records GROUP BY batch_id),
ids AS (SELECT batch_id FROM staged_batches UNION SELECT batch_id FROM c UNION SELECT batch_id FROM k)
SELECT ids.batch_id, b.declared_customers, coalesce(c.n, 0) AS actual_customers, b.declared_complaints,
       coalesce(k.n, 0) AS actual_complaints, b.declared_customers = coalesce(c.n, 0) AS customers_match,
       b.declared_complaints = coalesce(k.n, 0) AS complaints_match
FROM ids LEFT JOIN staged_batches b USING (batch_id) LEFT JOIN c USING (batch_id) LEFT JOIN k USING (batch_id)
