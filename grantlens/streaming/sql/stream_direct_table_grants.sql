-- uses: audited_catalogs, resolve_flat
SELECT grantee, table_catalog AS catalog_name, table_schema AS schema_name, table_name, privilege_type, resolve_flat.*
FROM table_privileges JOIN resolve_flat ON grantee = grantee_key
WHERE table_catalog IN (SELECT catalog_name FROM audited_catalogs) AND table_schema <> 'information_schema'
