-- uses: group_entries, directory_records
SELECT group_scope, group_id, ordinal, member_value, member_type, principal AS member_name,
       CASE WHEN member_type IS NULL THEN 'ignored'
            WHEN principal_id IS NULL THEN 'missing'
            WHEN principal IS NULL AND member_type <> 'group' THEN 'unnamed'
            ELSE 'resolved' END AS status,
       place <= 20 AS within_limit
FROM group_entries LEFT JOIN directory_records ON principal_type = member_type AND principal_id = member_value
