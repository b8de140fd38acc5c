-- with: table_privileges = apply_grant_changes
-- uses: access_rollup
SELECT * FROM access_rollup
