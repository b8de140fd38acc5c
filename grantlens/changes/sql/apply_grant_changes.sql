-- uses: grant_events
SELECT grantee, table_catalog, table_schema, table_name, privilege_type, change_id AS last_change_id
FROM grant_events
WHERE is_last AND change_type = 'GRANT'
