-- uses: group_closure
SELECT down.group_id, min(up.group_id) AS cycle_id, count(*) AS cycle_size
FROM group_closure down
JOIN group_closure up ON up.group_id = down.nested_group_id AND up.nested_group_id = down.group_id
WHERE down.group_scope = 'account' AND up.group_scope = 'account'
GROUP BY ALL
