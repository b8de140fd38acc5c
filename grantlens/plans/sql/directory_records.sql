-- Users, service principals and account groups, named or not.
SELECT 'user' AS principal_type, id AS principal_id, user_name AS principal,
       coalesce(display_name, '') AS principal_display_name, active
FROM dir_users
UNION ALL SELECT 'service_principal', id, application_id, coalesce(display_name, ''), active FROM dir_service_principals
UNION ALL SELECT 'group', id, display_name, display_name, NULL FROM dir_groups WHERE group_scope = 'account'
