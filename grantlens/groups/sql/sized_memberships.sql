-- The effective members of account groups, each with the size of its group.
-- uses: expand_all_groups
SELECT group_id, principal_type, principal_id, count(*) OVER (PARTITION BY group_id) AS size
FROM expand_all_groups
WHERE group_scope = 'account'
