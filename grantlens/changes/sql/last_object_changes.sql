-- The change that decides each catalog grant, schema grant and owner at the moment.
SELECT * FROM object_changes
WHERE change_type IN ('GRANT', 'REVOKE', 'SET_OWNER') AND changed_at <= TIMESTAMPTZ '2025-03-16 00:00:00+00'
QUALIFY 1 = row_number() OVER (
    PARTITION BY object_level, catalog_name, if(object_level = 'catalog', '', schema_name),
                 if(object_level = 'table', table_name, ''), if(change_type = 'SET_OWNER', NULL, [grantee, privilege_type])
    ORDER BY changed_at DESC, change_id DESC
)
