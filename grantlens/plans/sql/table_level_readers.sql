-- uses: table_privilege_sets
SELECT * FROM table_privilege_sets WHERE list_has_any(privilege_type, ['SELECT', 'ALL_PRIVILEGES', 'OWNER'])
