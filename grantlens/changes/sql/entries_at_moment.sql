SELECT group_id, group_scope, ordinal, member_ref, member_value
FROM (
    SELECT *, 'ADD' AS change_type FROM dir_group_members
    UNION ALL BY NAME
    SELECT * FROM dir_member_changes
    WHERE change_type IN ('ADD', 'REMOVE') AND changed_at <= TIMESTAMPTZ '2025-03-16 00:00:00+00'
)
QUALIFY change_type = 'ADD' AND 1 = row_number() OVER (
    PARTITION BY group_id, group_scope, ordinal ORDER BY changed_at DESC NULLS LAST, change_id DESC
)
