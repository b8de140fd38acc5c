SELECT 1 AS filter_no, id, user_name AS record_name FROM dir_users WHERE contains(user_name, '@partner.')
UNION ALL
SELECT 2, id, user_name FROM dir_users WHERE starts_with(user_name, 'b') AND active = true
UNION ALL
SELECT 3, id, application_id FROM dir_service_principals WHERE contains(display_name, 'loader') OR active <> true
UNION ALL
SELECT 4, id, display_name FROM dir_groups
WHERE group_scope = 'account' AND (display_name = 'admins' OR starts_with(display_name, 'finance-'))
UNION ALL
SELECT 5, id, display_name FROM dir_groups WHERE group_scope = 'workspace' AND display_name <> 'users'
