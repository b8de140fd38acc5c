-- uses: object_owners, resolve_expanded, directory_records
SELECT object_level, catalog_name, schema_name, table_name, owner_name,
       CASE WHEN owner_name IS NULL THEN 'no_owner'
            WHEN principal_id IS NULL THEN 'unresolved'
            WHEN grantee_key IS NULL THEN 'empty_group'
            ELSE 'inactive' END AS reason
FROM object_owners
LEFT JOIN (
    SELECT grantee_key, bool_or(coalesce(active, true)) AS anyone_active
    FROM resolve_expanded JOIN directory_records USING (principal_type, principal_id)
    GROUP BY ALL
) ON owner_name = grantee_key
WHERE anyone_active IS NOT TRUE
