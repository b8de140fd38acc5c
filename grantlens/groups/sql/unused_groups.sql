-- uses: first_name_matches, group_closure
WITH granted AS (SELECT group_scope, principal_id AS group_id FROM first_name_matches WHERE principal_type = 'group')
SELECT id AS group_id, display_name,
       (SELECT count(*) FROM dir_group_members m WHERE m.group_scope = 'account' AND m.group_id = g.id) AS entry_count
FROM dir_groups g
WHERE group_scope = 'account'
  AND id NOT IN (SELECT group_id FROM granted WHERE group_scope = 'account')
  AND id NOT IN (SELECT nested_group_id FROM group_closure JOIN granted USING (group_scope, group_id))
