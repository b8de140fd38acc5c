-- uses: table_privilege_sets, table_read_access, catalog_access, schema_access
SELECT principal_type, principal_id, t.principal, catalog_name, schema_name, table_name,
       t.privilege_type AS table_privilege, c.principal IS NULL AS lacks_catalog, s.principal IS NULL AS lacks_schema,
       NOT list_has_any(t.privilege_type, ['SELECT', 'ALL_PRIVILEGES', 'OWNER']) AS lacks_read
FROM table_privilege_sets t
ANTI JOIN table_read_access USING (principal_type, principal_id, catalog_name, schema_name, table_name)
LEFT JOIN catalog_access c USING (principal_type, principal_id, catalog_name)
LEFT JOIN schema_access s USING (principal_type, principal_id, catalog_name, schema_name)
WHERE list_has_any(t.privilege_type, ['SELECT', 'MODIFY', 'ALL_PRIVILEGES', 'OWNER'])
