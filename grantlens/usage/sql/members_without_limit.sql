-- with: followed_links = group_links
-- uses: resolve_expanded
SELECT grantee_key AS grantee, principal, principal_type || ' ' || principal_id AS member FROM resolve_expanded
