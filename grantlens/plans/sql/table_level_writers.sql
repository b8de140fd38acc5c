-- uses: table_level_readers
SELECT * FROM table_level_readers WHERE list_has_any(privilege_type, ['MODIFY', 'ALL_PRIVILEGES', 'OWNER'])
