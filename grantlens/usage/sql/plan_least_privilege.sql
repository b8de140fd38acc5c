-- uses: members_without_limit, direct_grants, reviewed_uses
SELECT grantee, catalog_name, schema_name, table_name, privilege_type,
       count(DISTINCT member) AS member_count, count(DISTINCT member) FILTER (is_recent) AS using_count,
       CASE WHEN using_count = 0 THEN 'revoke'
            WHEN bool_or(is_recent AND action = 'WRITE') THEN NULL
            WHEN privilege_type = 'MODIFY' THEN 'revoke'
            WHEN privilege_type = 'ALL_PRIVILEGES' THEN 'reduce_to_select' END AS advice
FROM (SELECT * EXCLUDE (principal) FROM direct_grants)
LEFT JOIN members_without_limit USING (grantee)
LEFT JOIN reviewed_uses USING (principal, catalog_name, schema_name, table_name)
WHERE object_level = 'table' AND privilege_type IN ('SELECT', 'MODIFY', 'ALL_PRIVILEGES')
GROUP BY grantee, catalog_name, schema_name, table_name, privilege_type
HAVING advice IS NOT NULL
