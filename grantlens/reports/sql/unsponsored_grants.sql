-- uses: audited_catalogs, directory_records
SELECT grantee, table_catalog AS catalog_name, table_schema AS schema_name, table_name, privilege_type,
       CASE WHEN count(principal) > 0 THEN 'inactive' WHEN count(grantor) > 0 THEN 'unknown' ELSE 'not_recorded' END
           AS reason
FROM table_privileges LEFT JOIN directory_records ON grantor = principal AND principal_type <> 'group'
WHERE table_catalog IN (SELECT catalog_name FROM audited_catalogs) AND table_schema <> 'information_schema'
  AND grantee IS NOT NULL AND privilege_type IS NOT NULL
GROUP BY ALL
HAVING count(principal) FILTER (active IS NOT FALSE) = 0
