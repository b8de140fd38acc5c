SELECT 'user' AS record_type, 'account' AS record_scope, id, user_name AS record_name, display_name, active
FROM dir_users
UNION ALL SELECT 'service_principal', 'account', id, application_id, display_name, active FROM dir_service_principals
UNION ALL SELECT 'group', group_scope, id, display_name, display_name, NULL FROM dir_groups
