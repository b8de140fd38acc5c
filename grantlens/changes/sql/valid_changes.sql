SELECT DISTINCT *
FROM privilege_changes
WHERE change_type IN ('GRANT', 'REVOKE')
  AND grantee IS NOT NULL AND table_schema IS NOT NULL AND privilege_type IS NOT NULL
