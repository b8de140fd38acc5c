-- with: audited_grants = logged_grantees, followed_links = group_links
-- uses: valid_changes, resolve_flat, resolve_expanded
SELECT change_id, changed_at, actor, grantee, table_catalog, table_schema, table_name, privilege_type,
       f.principal_type = 'group' AS via_group
FROM valid_changes
JOIN resolve_flat f ON grantee = f.grantee_key
SEMI JOIN resolve_expanded e ON grantee = e.grantee_key AND actor = e.principal
WHERE change_type = 'GRANT'
