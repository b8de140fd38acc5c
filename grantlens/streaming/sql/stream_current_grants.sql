-- uses: valid_changes
SELECT grantee, table_catalog, table_schema, table_name, privilege_type,
       last(change_type ORDER BY changed_at, change_id) = 'GRANT' AS is_held,
       last(change_id ORDER BY changed_at, change_id) AS last_change_id,
       max(changed_at) AS last_changed_at, count(*) AS change_count
FROM valid_changes
GROUP BY ALL
