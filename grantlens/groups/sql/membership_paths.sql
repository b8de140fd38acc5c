-- uses: first_name_matches, followed_links
WITH RECURSIVE chains AS (
    SELECT grantee AS grantee_key, group_scope, principal_id AS group_id, [principal_id] AS group_path
    FROM first_name_matches
    WHERE principal_type = 'group'
    UNION ALL
    SELECT grantee_key, 'account', principal_id, list_append(group_path, principal_id)
    FROM chains JOIN followed_links USING (group_scope, group_id)
    WHERE principal_type = 'group' AND NOT list_contains(group_path, principal_id)
)
SELECT grantee_key, principal_type, principal_id, group_path, len(group_path)::INTEGER AS depth
FROM chains JOIN followed_links USING (group_scope, group_id)
WHERE principal_type <> 'group'
QUALIFY row_number() OVER (PARTITION BY grantee_key, principal_type, principal_id ORDER BY depth, group_path) = 1
