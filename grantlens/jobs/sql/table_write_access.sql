-- uses: table_read_access
SELECT * REPLACE ('write' AS table_access_label)
FROM table_read_access
WHERE list_has_any(table_privilege, ['MODIFY', 'ALL_PRIVILEGES', 'OWNER'])
