-- uses: grant_events
SELECT grantee, table_catalog, table_schema, table_name, privilege_type,
       changed_at AS valid_from, change_id AS opened_by,
       lead(changed_at) OVER in_order AS valid_to, lead(change_id) OVER in_order AS closed_by
FROM grant_events
WHERE change_type <> previous_type
WINDOW in_order AS (
    PARTITION BY grantee, table_catalog, table_schema, table_name, privilege_type
    ORDER BY changed_at NULLS FIRST, change_id
)
QUALIFY change_type = 'GRANT'
