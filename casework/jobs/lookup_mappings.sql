-- Expected result of lookup_mappings, in DuckDB SQL over the raw tables.
SELECT 'severity' AS lookup, severity_name AS name, severity_id AS id FROM severity_levels
UNION ALL SELECT 'type', type_name, type_id FROM complaint_types
