-- uses: catalog_access, schema_access
SELECT s.* EXCLUDE (privilege_type), c.privilege_type AS catalog_privilege, s.privilege_type AS schema_privilege
FROM schema_access s JOIN catalog_access c USING (principal_type, principal_id, catalog_name)
