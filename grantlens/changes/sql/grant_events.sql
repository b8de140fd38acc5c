-- The valid changes, after a GRANT without time or id for each grant held at the start.
-- uses: valid_changes
SELECT *, coalesce(lag(change_type) OVER in_order, 'REVOKE') AS previous_type,
       lead(change_type) OVER in_order IS NULL AS is_last
FROM (
    SELECT DISTINCT grantee, table_catalog, table_schema, table_name, privilege_type, 'GRANT' AS change_type
    FROM table_privileges
    WHERE grantee IS NOT NULL AND table_schema IS NOT NULL AND privilege_type IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM valid_changes
)
WINDOW in_order AS (
    PARTITION BY grantee, table_catalog, table_schema, table_name, privilege_type
    ORDER BY changed_at NULLS FIRST, change_id
)
