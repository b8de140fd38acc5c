-- uses: first_name_matches, resolve_flat, followed_links
WITH RECURSIVE reached AS (
    SELECT grantee, group_scope, principal_id AS group_id FROM first_name_matches WHERE principal_type = 'group'
    UNION
    SELECT grantee, 'account', principal_id
    FROM reached JOIN followed_links USING (group_scope, group_id)
    WHERE principal_type = 'group'
)
SELECT * FROM resolve_flat WHERE principal_type <> 'group'
UNION
SELECT principal_type, principal_id, principal, principal_display_name, grantee
FROM reached JOIN followed_links USING (group_scope, group_id)
WHERE principal_type <> 'group'
