-- uses: unresolved_grantees, directory_principals
SELECT grantee, principal_type, principal_id, principal, catalog_grants + schema_grants + table_grants AS grant_count
FROM unresolved_grantees
JOIN directory_principals ON lower(nfc_normalize(trim(grantee, ' '))) = lower(nfc_normalize(trim(principal, ' ')))
