-- Walks every chain that repeats no nested group.
-- uses: group_nesting
WITH RECURSIVE chains AS (
    SELECT group_scope, group_id, nested_group_id, [nested_group_id] AS chain FROM group_nesting
    UNION ALL
    SELECT c.group_scope, c.group_id, n.nested_group_id, list_append(chain, n.nested_group_id)
    FROM chains c JOIN group_nesting n ON n.group_scope = 'account' AND n.group_id = c.nested_group_id
    WHERE NOT list_contains(chain, n.nested_group_id)
)
SELECT group_scope, group_id, nested_group_id, min(len(chain))::INTEGER AS depth FROM chains GROUP BY ALL
