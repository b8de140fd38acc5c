-- uses: table_privilege_sets, catalog_schema_access
SELECT principal_type, principal_id, t.principal, catalog_name, schema_name, table_name,
       privilege_type AS table_privilege, table_access_label
FROM table_privilege_sets t
JOIN catalog_schema_access USING (principal_type, principal_id, catalog_name, schema_name)
JOIN (VALUES ('tag', ['APPLY_TAG', 'ALL_PRIVILEGES', 'OWNER']), ('manage', ['MANAGE', 'OWNER']), ('nothing', []))
    AS labelled (table_access_label, wanted) ON list_has_any(privilege_type, wanted)
