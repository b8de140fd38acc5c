-- uses: last_object_changes
SELECT table_catalog, table_schema, t.table_name, if(change_id IS NULL, table_owner, grantee) AS table_owner
FROM info_tables t
LEFT JOIN (FROM last_object_changes WHERE object_level = 'table' AND change_type = 'SET_OWNER') c
    ON table_catalog = catalog_name AND table_schema = schema_name AND t.table_name = c.table_name
