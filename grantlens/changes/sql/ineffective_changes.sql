-- uses: grant_events
SELECT change_id, changed_at, actor, grantee, table_catalog, table_schema, table_name, privilege_type,
       CASE change_type WHEN 'GRANT' THEN 'already_held' ELSE 'not_held' END AS reason
FROM grant_events
WHERE change_type = previous_type
