SELECT *, (list_position - 1) // 10000 * 10000 + 1 AS start_index
FROM (
    SELECT id, user_name, display_name, row_number() OVER (ORDER BY display_name DESC NULLS LAST, id) AS list_position
    FROM dir_users
)
