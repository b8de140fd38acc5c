-- uses: table_write_access, held_grants
SELECT principal_type, principal_id, w.principal, catalog_name, schema_name, table_name,
       list_sort(list_distinct(list(grantee) FILTER (privilege_type = 'SELECT'))) AS select_via,
       list_sort(list_distinct(list(grantee) FILTER (privilege_type = 'MODIFY'))) AS modify_via
FROM table_write_access w JOIN held_grants USING (principal_type, principal_id, catalog_name, schema_name, table_name)
WHERE NOT list_has_any(table_privilege, ['ALL_PRIVILEGES', 'OWNER'])
GROUP BY ALL
HAVING NOT list_has_any(select_via, modify_via)
