-- uses: group_links
SELECT DISTINCT group_scope, group_id, principal_id AS nested_group_id FROM group_links WHERE principal_type = 'group'
