-- Expected result of assign_surrogate_keys, in DuckDB SQL over the raw tables.
SELECT customer_uuid, row_number() OVER (ORDER BY record_seq) AS customer_id, record_seq FROM (
  SELECT customer_uuid, record_seq FROM customer_records WHERE customer_uuid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_uuid ORDER BY record_seq) = 1)
