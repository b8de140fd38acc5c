-- The entries that lead somewhere, with the record that they lead to.
-- uses: group_entries, directory_records
SELECT group_scope, group_id, place, principal_type, principal_id, principal, principal_display_name
FROM group_entries JOIN directory_records ON principal_type = member_type AND principal_id = member_value
WHERE principal_type = 'group' OR principal IS NOT NULL
