-- uses: table_level_readers, catalog_schema_access
SELECT t.* EXCLUDE (privilege_type), catalog_privilege, schema_privilege, privilege_type AS table_privilege,
       'read' AS table_access_label
FROM table_level_readers t JOIN catalog_schema_access USING (principal_type, principal_id, catalog_name, schema_name)
