-- Every grant and ownership, in or out of scope.
SELECT 'catalog' AS object_level, grantee, catalog_name, NULL::VARCHAR AS schema_name, NULL::VARCHAR AS table_name,
       privilege_type
FROM catalog_privileges
UNION ALL SELECT 'schema', grantee, catalog_name, schema_name, NULL, privilege_type FROM schema_privileges
UNION ALL SELECT 'table', grantee, table_catalog, table_schema, table_name, privilege_type FROM table_privileges
UNION ALL SELECT 'catalog', catalog_owner, catalog_name, NULL, NULL, 'OWNER' FROM info_catalogs
UNION ALL SELECT 'schema', schema_owner, catalog_name, schema_name, NULL, 'OWNER' FROM info_schemata
UNION ALL SELECT 'table', table_owner, table_catalog, table_schema, table_name, 'OWNER' FROM info_tables
