-- uses: audited_grants, resolve_flat
SELECT object_level, catalog_name, schema_name, table_name, grantee AS owner_name,
       principal_type, principal_id, principal_display_name
FROM audited_grants LEFT JOIN resolve_flat ON grantee = grantee_key
WHERE privilege_type = 'OWNER'
