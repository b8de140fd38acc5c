-- uses: first_name_matches
SELECT principal_type, principal_id, grantee AS principal, principal_display_name, grantee AS grantee_key
FROM first_name_matches
