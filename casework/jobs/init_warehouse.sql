-- Expected result of init_warehouse, in DuckDB SQL over the raw tables.
SELECT 'severity_levels' AS table_name, (SELECT count(*) FROM severity_levels) AS row_count
UNION ALL SELECT 'complaint_types', (SELECT count(*) FROM complaint_types)
UNION ALL SELECT 'customers', 0 UNION ALL SELECT 'complaints', 0 UNION ALL SELECT 'complaint_resolutions', 0
