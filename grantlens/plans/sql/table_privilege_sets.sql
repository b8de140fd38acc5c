-- uses: held_grants
SELECT principal, principal_id, principal_type, principal_display_name, catalog_name, schema_name, table_name,
       list_sort(list_distinct(list(privilege_type))) AS privilege_type
FROM held_grants
WHERE object_level = 'table'
GROUP BY ALL
