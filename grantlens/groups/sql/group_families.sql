-- uses: group_nesting
WITH RECURSIVE linked AS (
    SELECT group_id AS one, nested_group_id AS other FROM group_nesting WHERE group_scope = 'account'
    UNION ALL
    SELECT nested_group_id, group_id FROM group_nesting WHERE group_scope = 'account'
), relatives AS (
    SELECT id AS group_id, id AS relative_id FROM dir_groups WHERE group_scope = 'account'
    UNION
    SELECT group_id, other FROM relatives JOIN linked ON one = relative_id
)
SELECT group_id, min(relative_id) AS family_id, count(*) AS family_size FROM relatives GROUP BY ALL
