-- uses: last_object_changes
SELECT catalog_name, schema_name, if(change_id IS NULL, schema_owner, grantee) AS schema_owner
FROM info_schemata
LEFT JOIN (FROM last_object_changes WHERE object_level = 'schema' AND change_type = 'SET_OWNER')
    USING (catalog_name, schema_name)
