-- Expected result of reopened_complaints, in DuckDB SQL over the raw tables.
WITH r AS (
  SELECT complaint_uuid, resolution_seq, resolution_status,
         max(CAST(resolution_status IN ('Resolved', 'Closed') AS INTEGER)) OVER (
           PARTITION BY complaint_uuid ORDER BY resolution_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS done_before
  FROM resolution_records)
SELECT complaint_uuid, resolution_seq AS reopened_seq, resolution_status FROM r
WHERE done_before = 1 AND resolution_status IN ('Open', 'In Progress')
