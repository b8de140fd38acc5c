-- Both grantee maps, with the plain misspellings put right and without deactivated principals.
-- uses: resolve_flat, resolve_expanded, misspelled_grantees, directory_principals, directory_records
SELECT *
FROM (
    SELECT 'flat' AS kind, * FROM resolve_flat
    UNION ALL SELECT 'expanded', * FROM resolve_expanded
    UNION ALL
    SELECT unnest(['flat', 'expanded']), p.*, grantee
    FROM (FROM misspelled_grantees QUALIFY count(*) OVER (PARTITION BY grantee) = 1)
    JOIN directory_principals p USING (principal_type, principal_id)
    WHERE principal_type <> 'group'
)
ANTI JOIN (FROM directory_records WHERE NOT active) USING (principal_type, principal_id)
