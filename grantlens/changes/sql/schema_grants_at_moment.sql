-- uses: last_object_changes
SELECT grantee, catalog_name, schema_name, privilege_type
FROM schema_privileges
FULL JOIN (FROM last_object_changes WHERE object_level = 'schema' AND change_type <> 'SET_OWNER')
    USING (grantee, catalog_name, schema_name, privilege_type)
WHERE change_type IS DISTINCT FROM 'REVOKE'
