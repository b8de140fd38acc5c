-- Every record that a grantee could name, with the precedence of the rule that finds it.
-- uses: map_default_groups, directory_principals
SELECT grantee, workspace_group, principal_type, principal_id, principal_display_name, 'account' AS group_scope,
       CASE principal_type WHEN 'user' THEN 1 WHEN 'service_principal' THEN 2 ELSE 4 END AS precedence
FROM map_default_groups JOIN directory_principals ON grantee = principal
UNION ALL
SELECT grantee, workspace_group, 'group', id, grantee, 'workspace', 3
FROM map_default_groups JOIN dir_groups ON group_scope = 'workspace' AND display_name = workspace_group
