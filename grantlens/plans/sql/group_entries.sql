-- The entries of the groups that exist, each with its place in the list and the kind that it points to.
SELECT m.*,
       row_number() OVER (PARTITION BY m.group_scope, m.group_id ORDER BY ordinal) AS place,
       CASE WHEN starts_with(member_ref, 'Users/') THEN 'user'
            WHEN starts_with(member_ref, 'ServicePrincipals/') THEN 'service_principal'
            WHEN starts_with(member_ref, 'Groups/') THEN 'group' END AS member_type
FROM dir_group_members m JOIN dir_groups g ON g.id = m.group_id AND g.group_scope = m.group_scope
