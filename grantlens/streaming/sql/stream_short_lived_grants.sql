-- uses: valid_changes
SELECT g.change_id AS grant_change_id, r.change_id AS revoke_change_id,
       grantee, table_catalog, table_schema, table_name, privilege_type,
       g.changed_at AS granted_at, r.changed_at AS revoked_at
FROM valid_changes g JOIN valid_changes r USING (grantee, table_catalog, table_schema, table_name, privilege_type)
WHERE g.change_type = 'GRANT' AND r.change_type = 'REVOKE'
  AND (g.changed_at, g.change_id) < (r.changed_at, r.change_id)
  AND r.changed_at <= g.changed_at + INTERVAL 1 HOUR
