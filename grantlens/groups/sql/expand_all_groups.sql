-- uses: group_closure, group_links
SELECT group_scope, group_id, principal_type, principal_id, principal, min(depth)::INTEGER AS depth
FROM (
    SELECT group_scope, group_id, principal_type, principal_id, principal, 1 AS depth FROM group_links
    UNION ALL
    SELECT c.group_scope, c.group_id, principal_type, principal_id, principal, depth + 1
    FROM group_closure c JOIN group_links l ON l.group_scope = 'account' AND l.group_id = nested_group_id
)
WHERE principal_type <> 'group'
GROUP BY ALL
